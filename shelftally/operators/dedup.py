"""Deduplication by key, and expansion of row counts back into duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    every,
    explode,
    least,
    lit,
    row_number,
    sequence,
)

from shelftally.operators.joins import MAX_BROADCAST_KEYS, filter_by_keys
from shelftally.session import materialize

COPIES_PER_BLOCK = 100_000


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first full row per key, ordered by ``order_by``. Null keys form one group.

    Spark also applies the rank filter before the shuffle, so each map task emits one row per key
    and a hot key doesn't cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def deduplicate_new_keys(
    df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Like ``deduplicate_by_key``, but keep only keys that are not in ``existing_df``.

    Reads ``df`` several times. Keys are counted first, so rows with a new, unique key avoid a
    shuffle unless there are too many conflicting keys to broadcast.
    """
    incoming_keys = df.select(*keys, lit(True).alias("_arrived"))
    all_keys = incoming_keys.unionByName(
        existing_df.select(*keys, lit(False).alias("_arrived"))
    )
    has_conflict = (bool_or("_arrived") & (F.count("*") > 1)).alias("_contested")
    flagged_keys = all_keys.groupBy(*keys).agg(
        has_conflict, every("_arrived").alias("_new")
    )
    conflicting_keys = materialize(flagged_keys.filter("_contested"))
    if conflicting_keys.count() > max_broadcast_keys:
        existing_keys = conflicting_keys.filter(~col("_new")).select(*keys)
        return filter_by_keys(
            deduplicate_by_key(df, keys, order_by), existing_keys, "left_anti"
        )
    unique_df = filter_by_keys(
        df, broadcast(conflicting_keys.select(*keys)), "left_anti"
    )
    duplicates_df = filter_by_keys(
        df, broadcast(conflicting_keys.filter("_new").select(*keys))
    )
    return unique_df.unionByName(deduplicate_by_key(duplicates_df, keys, order_by))


def repeat_rows(
    df: DataFrame, num_copies: Column, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row ``num_copies`` times, adding a zero-based ``copy_number``.

    Large counts are split into blocks that are exploded in parallel.
    """
    count = col("_times")
    blocks_df = (
        df.withColumn("_times", num_copies)
        .filter(count > 0)
        .withColumn("_done", explode(sequence(lit(0), count - 1, lit(block))))
    )
    # Each block is one small row, so AQE would otherwise coalesce them into a single partition.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    block_size = least(count - col("_done"), lit(block))
    return (
        blocks_df.repartition(num_partitions, "_done", *df.columns)
        .withColumn("_copy", explode(sequence(lit(0), block_size - 1)))
        .select(*df.columns, (col("_done") + col("_copy")).alias("copy_number"))
    )
