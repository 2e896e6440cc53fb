"""Date operators. Their input scales with the number of days rather than the catalogue size."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    when,
)


def collect_distinct_days(df: DataFrame, date_col: str) -> list[date]:
    """Collect the distinct dates in ``date_col``, in ascending order."""
    return sorted(row[0] for row in df.select(date_col).distinct().collect())


def build_date_spine(
    spark: SparkSession, start: date, end: date, date_col: str
) -> DataFrame:
    """Return one row per day from ``start`` to ``end``, inclusive."""
    offsets_df = spark.range(0, (end - start).days + 1, numPartitions=1)
    return offsets_df.select(
        date_add(lit(start), col("id").cast("int")).alias(date_col)
    )


def fill_missing_days(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Fill date gaps with rows of zeros. Expects one row of counts per day."""
    span_end = coalesce(
        date_sub(lead(date_col).over(Window.orderBy(date_col)), 1), col(date_col)
    )
    spans_df = daily_df.withColumn("_until", span_end)
    is_present = col("_day") == col(date_col)
    return spans_df.withColumn("_day", explode(sequence(date_col, "_until"))).select(
        col("_day").alias(date_col),
        *(
            when(is_present, col(c)).otherwise(0).alias(c)
            for c in daily_df.columns
            if c != date_col
        ),
    )
