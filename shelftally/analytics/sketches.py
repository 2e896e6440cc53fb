"""Approximate metrics from fixed-size, mergeable sketches, which bound shuffle size under skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    get,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from shelftally.functions.categories import top_level
from shelftally.functions.keys import NO_BRAND
from shelftally.functions.measures import LOOKBACK_DAYS
from shelftally.models.staging import SNAPSHOT_KEY, stage
from shelftally.models.star import StarSchema

_DAY_CATEGORY_KEYS = ("full_date", "category_level_1")

# A sketch keeps its 2^14 smallest hashes: exact up to that count, 0.8% standard error beyond.
_LOG_SKETCH_SIZE = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
_PERCENTILES = (25, 50, 75, 95)

# Tracking this many brands per category keeps each count's error within 0.1% of the category's rows.
_MAX_TRACKED_BRANDS = 3000


def coverage_sketches(star: StarSchema) -> DataFrame:
    """Build a theta sketch of product ids per date and top-level category.

    Row order and duplicates do not affect the sketch.
    """
    sketch = theta_sketch_agg("product_id", _LOG_SKETCH_SIZE).alias("products")
    return (
        star.dated_sightings("category_level_1")
        .groupBy(*_DAY_CATEGORY_KEYS)
        .agg(sketch)
    )


def rolling_coverage(sketches: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Estimate distinct products for each sketch date and its trailing window of ``days`` days."""
    daily_estimate = when(col("age") == 0, theta_sketch_estimate("products"))
    rolling_estimate = theta_sketch_estimate(
        theta_union_agg("products", _LOG_SKETCH_SIZE)
    )
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("full_date", "age").alias("full_date"), "category_level_1")
        .agg(
            F.max(daily_estimate).alias("products_1d"),
            rolling_estimate.alias(f"products_{days}d"),
        )
        .filter(col("products_1d").isNotNull())
    )


def price_quantiles(star: StarSchema) -> DataFrame:
    """Compute the exact price range and approximate quantiles per date and top-level category."""
    snapshots = star.dated_sightings("category_level_1", "price")
    fractions = [percent / 100 for percent in _PERCENTILES]
    return (
        snapshots.select(*SNAPSHOT_KEY, *_DAY_CATEGORY_KEYS, "price")
        .distinct()
        .groupBy(*_DAY_CATEGORY_KEYS)
        .agg(
            count("*").alias("products"),
            F.min("price").alias("min_price"),
            percentile_approx("price", fractions, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max("price").alias("max_price"),
        )
        .select(
            *_DAY_CATEGORY_KEYS,
            "products",
            "min_price",
            *(get("quantiles", i).alias(f"p{p}") for i, p in enumerate(_PERCENTILES)),
            "max_price",
        )
    )


def heavy_brands(raw: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return brands estimated to have at least ``min_share`` of a category's branded listings."""
    staged_df = stage(raw, ["brand_id", "primary_category_path"])
    brand_id = when(col("brand_id") != NO_BRAND, col("brand_id"))
    # At most 1 / min_share brands can qualify; double that to allow for estimation error.
    top_k = int(2 / min_share)
    top_brands = call_function(
        "approx_top_k", brand_id, lit(top_k), lit(max(top_k, _MAX_TRACKED_BRANDS))
    )
    estimated_rows = col("leader.count")
    category_rows = col("category_rows")
    return (
        staged_df.groupBy(top_level("primary_category_path").alias("category_level_1"))
        .agg(top_brands.alias("leaders"), count(brand_id).alias("category_rows"))
        .withColumn("leader", explode("leaders"))
        .filter(
            col("leader.item").isNotNull()
            & (estimated_rows >= category_rows * min_share)
        )
        .select(
            "category_level_1",
            col("leader.item").alias("brand_id"),
            estimated_rows.alias("estimated_rows"),
            category_rows,
        )
    )
