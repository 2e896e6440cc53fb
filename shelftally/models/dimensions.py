"""The date dimension and five SCD Type 1 dimensions built from staged rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    datediff,
    dayofmonth,
    desc,
    get,
    month,
    quarter,
    year,
)

from shelftally.functions import dates, keys
from shelftally.functions.categories import CATEGORY_LEVELS, path_levels
from shelftally.operators.days import build_date_spine
from shelftally.operators.dedup import deduplicate_by_key

# Columns that order staged rows by recency; higher values are newer.
RECENCY_COLUMNS = ("file_day", "extracted_at")
LAST_FILE_DAY = "last_file_day"


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table built from staged rows.

    ``key`` is the column that facts reference, and ``identity`` lists the natural key columns.
    Columns in ``attributes`` are overwritten by newer rows. ``finish`` adds derived columns.
    """

    table: str
    key: str
    identity: tuple[str, ...]
    attributes: tuple[str, ...]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def input_columns(self) -> tuple[str, ...]:
        """The staged columns that ``build`` reads."""
        return (*self.identity, *self.attributes, *RECENCY_COLUMNS)

    def latest(self, staged_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Return the latest ``attributes`` and ``last_file_day`` for each natural key.

        Ties are broken by the smallest attribute values.
        """
        if not attributes:
            return staged_df.groupBy(*self.identity).agg(
                F.max("file_day").alias(LAST_FILE_DAY)
            )
        latest_df = deduplicate_by_key(
            staged_df, self.identity, [*map(desc, RECENCY_COLUMNS), *attributes]
        )
        return latest_df.select(
            *self.identity, *attributes, col("file_day").alias(LAST_FILE_DAY)
        )

    def versions(self, staged_df: DataFrame) -> DataFrame:
        """Pre-aggregate staged rows to candidates for the latest row per key, without sorting.

        Among rows with the same key, attributes and arrival delay, the most recently extracted
        row is also in the latest file, so the recency columns can be aggregated independently.
        """
        arrival_delay = datediff("file_day", col("extracted_at").cast("date"))
        grouped = staged_df.groupBy(*self.identity, *self.attributes, arrival_delay)
        return grouped.agg(
            *(F.max(name).alias(name) for name in RECENCY_COLUMNS)
        ).select(*self.input_columns)

    def build(self, staged_df: DataFrame) -> DataFrame:
        """Build the dimension from the staged rows of one or more files."""
        return self.finish(self.latest(staged_df, self.attributes))


def _with_category_key_and_levels(paths: DataFrame) -> DataFrame:
    levels = path_levels("primary_category_path")
    return paths.select(
        keys.category_key().alias("category_id"),
        "primary_category_name",
        "primary_category_path",
        *(
            get(levels, i).alias(f"category_level_{i + 1}")
            for i in range(CATEGORY_LEVELS)
        ),
        LAST_FILE_DAY,
    )


def _with_delivery_key(terms: DataFrame) -> DataFrame:
    return terms.select(keys.delivery_key().alias("delivery_id"), "*")


PRODUCT = Dimension(
    table="dim_product",
    key="product_id",
    identity=("product_id",),
    attributes=(
        "sku",
        "name",
        "url_key",
        "url_path",
        "thumbnail_url",
        "imported",
        "origin",
        "shippable",
    ),
)
BRAND = Dimension(
    table="dim_brand",
    key="brand_id",
    identity=("brand_id",),
    attributes=("brand_name",),
)
SELLER = Dimension(
    table="dim_seller",
    key="seller_id",
    identity=("seller_id",),
    attributes=("seller_name", "is_from_official_store"),
)
CATEGORY = Dimension(
    table="dim_category",
    key="category_id",
    identity=("primary_category_path",),
    attributes=("primary_category_name",),
    finish=_with_category_key_and_levels,
)
DELIVERY = Dimension(
    table="dim_delivery",
    key="delivery_id",
    identity=(
        "is_express_delivery",
        "is_nextday_delivery",
        "is_normal_delivery",
        "order_route",
        "freeship_campaign",
        "fastest_delivery_time",
    ),
    attributes=(),
    finish=_with_delivery_key,
)

DIMENSIONS = (PRODUCT, BRAND, SELLER, CATEGORY, DELIVERY)


def build_date_dimension(
    spark: SparkSession,
    start: date = dates.CALENDAR_START,
    end: date = dates.CALENDAR_END,
) -> DataFrame:
    """Build the date dimension: one row per day, with English day and month names."""
    day = col("full_date")
    return build_date_spine(spark, start, end, "full_date").select(
        dates.date_key(day).alias("date_id"),
        day,
        year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
        quarter(day).alias("quarter"),
        date_format(day, "EEEE").alias("day_of_week"),
        date_format(day, "MMMM").alias("month_name"),
        dates.is_weekend(day).alias("is_weekend"),
    )
