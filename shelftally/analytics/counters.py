"""Audits of the cumulative units-sold counter, from which all sales are estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    when,
)

from shelftally.functions.measures import LOOKBACK_DAYS, total
from shelftally.models.star import StarSchema


def counter_reconciliation(star: StarSchema) -> DataFrame:
    """Reconcile each product's booked sales with the change in its counter.

    ``last_counter - first_counter = booked_units + lost_units - fallen_units``
    """
    delta = col("quantity_sold").cast("long") - col("previous_counter")
    beyond_lookback = datediff("full_date", "previous_date") > LOOKBACK_DAYS
    by_product = star.dated_facts().groupBy("product_id")
    return by_product.agg(
        count("*").alias("observations"),
        min_by("quantity_sold", "extracted_at").cast("long").alias("first_counter"),
        max_by("quantity_sold", "extracted_at").cast("long").alias("last_counter"),
        total("units").alias("booked_units"),
        total(delta, where=(delta > 0) & beyond_lookback).alias("lost_units"),
        total(-delta, where=delta < 0).alias("fallen_units"),
    )


def counter_anomalies(star: StarSchema) -> DataFrame:
    """Return counters that decreased, dropped to zero or rebounded, with any overstated sales.

    A missing counter is staged as 0, so when it reappears its full cumulative value is booked as
    one day's sales. Only the increase over the last positive value is plausible.
    """
    anomalies = _flag_counter_anomalies(star).filter(col("anomaly").isNotNull())
    return anomalies.select(
        "product_id",
        "full_date",
        "anomaly",
        "previous_counter",
        "quantity_sold",
        col("units").cast("long").alias("booked_units"),
        "overstated_units",
        (col("overstated_units") * col("price")).alias("overstated_revenue"),
    )


def corrected_daily_sales(star: StarSchema) -> DataFrame:
    """Return daily sales both as booked and corrected for counter rebounds."""
    corrected_units = col("units") - col("overstated_units")
    by_date = _flag_counter_anomalies(star).groupBy("full_date")
    return by_date.agg(
        total("units").alias("booked_units"),
        total("revenue").alias("booked_revenue"),
        count_if(col("overstated_units") > 0).alias("corrected_facts"),
        total(corrected_units).alias("corrected_units"),
        total(corrected_units * col("price")).alias("corrected_revenue"),
    )


def _flag_counter_anomalies(star: StarSchema) -> DataFrame:
    """Add ``anomaly`` (null if none) and ``overstated_units`` columns to the dated facts."""
    counter = col("quantity_sold")
    previous = col("previous_counter")
    baseline = col("known")
    preceding_window = (
        Window.partitionBy("product_id")
        .orderBy("extracted_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_positive = last(when(counter > 0, counter), ignorenulls=True).over(
        preceding_window
    )
    is_rebound = (previous == 0) & (counter > 0) & baseline.isNotNull()
    anomaly = (
        when((previous > 0) & (counter == 0), "vanished")
        .when(counter < previous, "fell")
        .when(is_rebound, "rebound")
    )
    booked = col("units").cast("long")
    zero = lit(0)
    overstated = greatest(
        when(is_rebound, booked - greatest(counter - baseline, zero)), zero
    )
    facts = star.dated_facts().withColumn("known", last_positive)
    return facts.withColumns({"anomaly": anomaly, "overstated_units": overstated})
