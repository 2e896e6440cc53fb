"""Profiling for issues that key tests miss: silently defaulted values and hash collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower, when

from shelftally.functions import keys
from shelftally.models.staging import DEFAULTS, SNAPSHOT_KEY, stage
from shelftally.operators.merge import union_all


def default_shares(raw: DataFrame) -> DataFrame:
    """Return the count and share of default values per file and non-boolean staged column."""
    defaults = {
        name: value for name, value in DEFAULTS.items() if not isinstance(value, bool)
    }
    default_counts = (
        count_if(col(name) == value).alias(name) for name, value in defaults.items()
    )
    return (
        stage(raw, [*defaults, "file_day"])
        .groupBy("file_day")
        .agg(count("*").alias("staged_rows"), *default_counts)
        .unpivot(["file_day", "staged_rows"], None, "column_name", "default_rows")
        .select("file_day", "column_name", "staged_rows", "default_rows")
        .withColumn("default_share", col("default_rows") / col("staged_rows"))
    )


def key_collisions(raw: DataFrame) -> DataFrame:
    """Return hashed keys that map to more than one brand, delivery, category or snapshot."""
    staged_df = stage(
        raw, [*SNAPSHOT_KEY, *keys.DELIVERY_ATTRIBUTES, "primary_category_path"]
    )
    # Only synthetic IDs are derived from the name. Any other ID identifies a single brand,
    # regardless of how its name is spelled.
    synthetic_brand_name = when(col("brand_id") < keys.NO_BRAND, lower("brand_name"))
    brands_df = stage(raw, ["brand_id", "brand_name"]).withColumn(
        "brand_name", synthetic_brand_name
    )
    return union_all(
        [
            _find_key_collisions(
                brands_df, "brand_id", col("brand_id"), "brand_id", "brand_name"
            ),
            _find_key_collisions(
                staged_df, "delivery_id", keys.delivery_key(), *keys.DELIVERY_ATTRIBUTES
            ),
            _find_key_collisions(
                staged_df, "category_id", keys.category_key(), "primary_category_path"
            ),
            _find_key_collisions(
                staged_df, "snapshot_id", keys.snapshot_key(), *SNAPSHOT_KEY
            ),
        ]
    )


def _find_key_collisions(
    staged_df: DataFrame, key_name: str, surrogate_key: Column, *natural_key: str
) -> DataFrame:
    return (
        staged_df.groupBy(*natural_key)
        .count()
        .groupBy(lit(key_name).alias("key_name"), surrogate_key.alias("key_value"))
        .agg(count("*").alias("meanings"), F.sum("count").alias("staged_rows"))
        .filter(col("meanings") > 1)
    )
