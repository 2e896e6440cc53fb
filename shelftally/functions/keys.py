"""Surrogate keys, computed directly from each row so that fact loads need no dimension lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    overlay,
    when,
    xxhash64,
)

NO_BRAND = -1

# Size of the synthetic brand id range, which counts down from -2.
SYNTHETIC_BRAND_IDS = 2147483646

# Delivery attributes, in the order they are concatenated for hashing.
DELIVERY_ATTRIBUTES = (
    "order_route",
    "freeship_campaign",
    "fastest_delivery_time",
    "is_express_delivery",
    "is_nextday_delivery",
    "is_normal_delivery",
)

# Spark's xxhash64 starts from seed 42 and seeds each argument with the hash of the previous one.
# This long hashes to 0, so the next argument gets the standard seed.
_ZERO_SEED = -365884300664092260


def text_hash(text: Column) -> Column:
    """Hash non-null text to a signed bigint with standard XXH64 (seed 0), matching other engines."""
    return xxhash64(lit(_ZERO_SEED), text)


def brand_key(source_id: Column, name: Column) -> Column:
    """Return the source id, else a negative id hashed from the lowercased name, else ``NO_BRAND``."""
    synthetic_id = -(F.abs(text_hash(lower(name)) % SYNTHETIC_BRAND_IDS) + 2)
    return coalesce(source_id, when(name.isNotNull(), synthetic_id), lit(NO_BRAND))


def category_key() -> Column:
    """Hash a staged row's full category path."""
    return text_hash(col("primary_category_path"))


def delivery_key() -> Column:
    """Hash a staged row's delivery attributes. No separator is used, so keys can collide."""
    return text_hash(
        concat(*(col(name).cast("string") for name in DELIVERY_ATTRIBUTES))
    )


def delivery_attributes_key() -> Column:
    """Hash the delivery attributes as separate arguments to disambiguate delivery key collisions."""
    return xxhash64(*DELIVERY_ATTRIBUTES)


def snapshot_key() -> Column:
    """Hash ``product_id`` concatenated with ``extracted_at``, padded to six fractional digits."""
    # Pad the cast instead of using date_format, which shifts times in the session time zone's DST gaps.
    timestamp_str = col("extracted_at").cast("string")
    padded = overlay(lit("0000-00-00 00:00:00.000000"), timestamp_str, 1)
    return text_hash(concat(col("product_id").cast("string"), padded))
