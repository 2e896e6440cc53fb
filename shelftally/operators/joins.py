"""Joins that handle skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from shelftally.session import enable_skew_join_optimization

# This many narrow keys can be broadcast without exhausting executor memory.
MAX_BROADCAST_KEYS = 400_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which must have one row per join key.

    The rebalance hint gives the lookup its own stage, so AQE can measure it and broadcast it if it
    is small. Otherwise both join inputs come directly from a shuffle, the plan shape AQE needs to
    split skewed partitions. Joining directly to an aggregate would prevent that optimization.
    """
    enable_skew_join_optimization(df.sparkSession)
    return df.join(lookup_df.hint("rebalance"), on, how)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join on all columns of ``keys_df``."""
    join_key = struct(*keys_df.columns).alias("_key")
    return (
        df.select("*", join_key)
        .join(keys_df.select(join_key), "_key", how)
        .drop("_key")
    )
