"""Standalone data quality checks that report violations. A check passes if it finds none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(col(column).isNull())


def count_nulls(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Return the row count, null count and pass flag per column and ``by`` group, in one scan."""
    null_counts = (count_if(col(name).isNull()).alias(name) for name in columns)
    return (
        df.groupBy(by)
        .agg(count("*").alias("row_count"), *null_counts)
        .unpivot([by, "row_count"], list(columns), "column_name", "failures")
        .select("column_name", by, "row_count", "failures")
        .withColumn("passed", col("failures") == 0)
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, ignoring keys that contain a null."""
    counts_df = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("occurrences"))
    )
    return counts_df.filter(col("occurrences") > 1)


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str, *measures: Column
) -> DataFrame:
    """Return non-null ``key`` values missing from ``parent_df``, with row counts and ``measures``.

    The child is aggregated to one row per key first, so hot keys do not skew the join.
    """
    non_null_df = child_df.filter(col(key).isNotNull())
    counts_df = non_null_df.groupBy(key).agg(count("*").alias("orphan_rows"), *measures)
    return counts_df.join(parent_df.select(key), key, "left_anti")
