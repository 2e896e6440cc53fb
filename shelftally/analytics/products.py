"""Per-product time series: dense daily facts, rolling sales and attribute history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from shelftally.functions.dates import calendar_date
from shelftally.functions.measures import counter_increment
from shelftally.models.staging import SNAPSHOT_KEY, stage
from shelftally.models.star import StarSchema
from shelftally.operators.series import rolling_sum_by_day, with_previous_row

TRACKED_ATTRIBUTES = ("name", "seller_id", "brand_id", "primary_category_path")


def fact_product_daily(star: StarSchema) -> DataFrame:
    """Build a dense fact table with one row per product and day since its first observation.

    Price and counter are forward-filled over missed days. To distinguish a missed crawl from zero
    sales, ``daily_units`` is null unless the product was observed on that day and the day before.
    """
    last_date = star.dated_sightings().agg(F.max("full_date")).first()[0]
    observed_date = col("full_date")
    day = col("day")
    next_date = lead(observed_date).over(
        Window.partitionBy("product_id").orderBy("extracted_at")
    )
    fill_end_date = coalesce(date_sub(next_date, 1), lit(last_date))
    is_consecutive = (day == observed_date) & (
        datediff(observed_date, "previous_date") == 1
    )
    increment = counter_increment(col("quantity_sold"), col("previous_counter"))
    return (
        star.dated_facts()
        .withColumn("until", fill_end_date)
        .filter(observed_date <= col("until"))
        .withColumn("day", explode(sequence(observed_date, "until")))
        .select(
            "product_id",
            day.alias("full_date"),
            (day == observed_date).alias("is_observed"),
            observed_date.alias("last_seen_date"),
            datediff(day, observed_date).alias("days_since_last_seen"),
            "price",
            "quantity_sold",
            when(is_consecutive, increment).alias("daily_units"),
        )
    )


def product_rolling_sales(star: StarSchema) -> DataFrame:
    """For each fact, sum the product's sales over the 7 and 30 calendar days ending on its date."""

    def trailing_sum(column: Column | str, days: int) -> Column:
        return rolling_sum_by_day(column, "product_id", "full_date", 1 - days, 0)

    totals = star.dated_facts().select(
        "product_id",
        "full_date",
        trailing_sum("units", 7).alias("units_7d"),
        trailing_sum("units", 30).alias("units_30d"),
        trailing_sum("revenue", 30).alias("revenue_30d"),
        trailing_sum(lit(1), 30).alias("observed_days_30d"),
    )
    return totals.withColumn(
        "weighted_price_30d", try_divide("revenue_30d", "units_30d")
    )


def attribute_history(
    raw: DataFrame, attributes: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Build an SCD Type 2 history of each product's ``attributes``; ``valid_to`` is exclusive.

    Reads raw rows because the dimension tables overwrite previous values.
    """
    valid_from = calendar_date(col("extracted_at")).alias("valid_from")
    staged = stage(raw, [*SNAPSHOT_KEY, *attributes]).select(
        "product_id", valid_from, *attributes
    )
    snapshots = with_previous_row(
        staged.filter(col("valid_from").isNotNull()), "product_id", "valid_from"
    )
    previous_attributes = struct(
        *(col("previous")[name].alias(name) for name in attributes)
    )
    version_starts = snapshots.filter(
        ~struct(*attributes).eqNullSafe(previous_attributes)
    )
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    position = col("position")
    end_position = coalesce(lead(position).over(product_window), "series_length")
    return version_starts.select(
        "product_id",
        row_number().over(product_window).alias("version_number"),
        *attributes,
        "valid_from",
        lead("valid_from").over(product_window).alias("valid_to"),
        (end_position - position).cast("long").alias("observations"),
    )
