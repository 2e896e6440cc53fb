"""Top-k and global ranking operators that avoid sorting a large input in a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
)

from shelftally.session import materialize

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order_by: SortOrder, k: int, rank_col: str) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, numbered from 1 in a leading ``rank_col``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_col), "*")


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows per group. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    other_cols = [name for name in df.columns if name != group_col]
    return df.select(group_col, row_number.alias(rank_col), *other_cols).filter(
        col(rank_col) <= k
    )


def with_running_totals(
    df: DataFrame, order_by: SortOrder, value_col: str
) -> DataFrame:
    """Add ``rank`` and the ``running_total`` and ``grand_total`` of ``value_col``.

    ``order_by`` must define a total order. Rows are range-partitioned, ranked and summed within
    each partition, then offset by the row count and sum of the preceding partitions. The partitions
    are materialized so that the offsets and the final join use the same range boundaries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per shuffle partition, regardless of input size.
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
        .select(
            "_range",
            coalesce(F.sum("_rows").over(preceding_window), lit(0)).alias(
                "_rows_before"
            ),
            coalesce(F.sum("_sum").over(preceding_window), lit(0)).alias("_sum_before"),
            F.sum("_sum").over(Window.partitionBy()).alias("grand_total"),
        )
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns,
        (col("_rows_before") + F.row_number().over(partition_window)).alias("rank"),
        (col("_sum_before") + F.sum(value_col).over(running_window)).alias(
            "running_total"
        ),
        "grand_total",
    )
