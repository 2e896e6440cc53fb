"""A mergeable quantile sketch for non-negative values, stored as ``(keys..., bucket, n)`` rows.

Buckets grow geometrically, as in Masson et al., "DDSketch" (2019), so quantiles are accurate to
within ``RELATIVE_ERROR`` and a sketch has at most about 1,500 rows regardless of input size.
Merging sums the bucket counts, so the result does not depend on partitioning or order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values at or below this bucket's upper bound (about 0.00005) are treated as zero.
_ZERO_BUCKET = -500


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of the non-null values in ``value_col`` for each group of ``keys``."""
    bucket = greatest(
        ceil(log(_BUCKET_GROWTH_FACTOR, value_col)), lit(_ZERO_BUCKET)
    ).alias("bucket")
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket)
        .agg(count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys`` to roll up finer-grained groups or combine multiple runs."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total count ``n`` and its estimated quantiles.

    ``probabilities`` maps each output column name to a quantile probability between 0 and 1.
    """
    window = Window.partitionBy(*keys)
    cumulative_share = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(
        window
    )
    bucket_estimate = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    value = when(col("bucket") > _ZERO_BUCKET, bucket_estimate).otherwise(0.0)
    quantile_cols = [
        F.min(when(col("share") >= p, value)).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        sketches.withColumn("share", cumulative_share)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *quantile_cols)
    )
