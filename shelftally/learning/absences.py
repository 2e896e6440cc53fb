"""Predict whether a missing product will return, using survival analysis of past absences."""

from __future__ import annotations

from datetime import date, timedelta
from math import prod

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    element_at,
    lead,
    least,
    lit,
    when,
)

from shelftally.functions.measures import LOOKBACK_DAYS
from shelftally.models.star import RawStarSchema
from shelftally.session import materialize
from shelftally.sources.raw import RawTable

HORIZON_DAYS = 14


def predict_return_probability(
    raw: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Estimate the probability that each product missing at ``cutoff`` returns within the horizon.

    Every fact up to the cutoff starts an interval that ends at the product's next fact. Intervals
    still open at the cutoff are right-censored, as in a Kaplan-Meier estimate. Products last seen
    out of stock get a separate curve, since they rarely return; stock status is only available in
    the raw rows. ``returned`` is the observed outcome and is not used for training.
    """
    intervals = materialize(_build_return_intervals(raw, cutoff, horizon_days))
    max_days = LOOKBACK_DAYS + horizon_days
    # Longer durations are equivalent here, so cap them to collect at most a few hundred rows.
    duration = least("days", lit(max_days + 1)).alias("days")
    counts = (
        intervals.groupBy("in_stock", "is_open", duration)
        .agg(count("*").alias("waits"))
        .collect()
    )
    in_stock_curve, out_of_stock_curve = (
        lit(
            _return_curve(
                [row for row in counts if row.in_stock == in_stock], horizon_days
            )
        )
        for in_stock in (True, False)
    )
    curve = when(col("in_stock"), in_stock_curve).otherwise(out_of_stock_curve)
    return intervals.filter(
        col("is_open") & col("days").between(1, LOOKBACK_DAYS)
    ).select(
        "product_id",
        col("days").alias("days_missing"),
        "returned",
        element_at(curve, col("days")).alias("return_probability"),
    )


def past_return_odds(raw: DataFrame) -> DataFrame:
    """Backtest return probabilities as of one horizon before the latest file, with outcomes."""
    return predict_return_probability(
        raw, RawTable(raw).newest_day() - timedelta(HORIZON_DAYS)
    )


def current_return_odds(raw: DataFrame) -> DataFrame:
    """Predict return probabilities for products missing from the latest file (no outcomes yet)."""
    return predict_return_probability(raw, RawTable(raw).newest_day()).drop("returned")


def _build_return_intervals(
    raw: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    product_window = Window.partitionBy("product_id").orderBy("full_date")
    next_date = col("next_date")
    return (
        RawStarSchema(raw)
        .dated_facts("availability")
        .withColumn("next_date", lead("full_date").over(product_window))
        .filter(col("full_date") <= cutoff)
        .select(
            "product_id",
            (~col("availability").try_cast("long").eqNullSafe(0)).alias("in_stock"),
            coalesce(next_date > cutoff, lit(True)).alias("is_open"),
            datediff(least(next_date, lit(cutoff)), "full_date").alias("days"),
            (next_date <= cutoff + timedelta(horizon_days))
            .eqNullSafe(True)
            .alias("returned"),
        )
    )


def _return_curve(counts: list[Row], horizon_days: int) -> list[float]:
    """Compute the probability of a return within the horizon after 1, 2, ... days of absence."""

    def conditional_survival(day: int) -> float:
        at_risk = sum(row.waits for row in counts if row.days >= day)
        events = sum(row.waits for row in counts if row.days == day and not row.is_open)
        # Add one to the risk set so that a small sample never yields a hazard of 1.
        return 1 - events / (at_risk + 1)

    return [
        1
        - prod(
            conditional_survival(days_missing + step)
            for step in range(1, horizon_days + 1)
        )
        for days_missing in range(1, LOOKBACK_DAYS + 1)
    ]
