"""The dashboard's two row-level datasets. Each has exactly one row per fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from shelftally.models.dimensions import (
    BRAND,
    CATEGORY,
    PRODUCT,
    SELLER,
    build_date_dimension,
)
from shelftally.models.facts import INCREMENT_COLUMN
from shelftally.models.star import StarSchema

DAILY_SALES_VIEW = "ds_daily_sales"
PRODUCT_DETAIL_VIEW = "ds_product_detail"


def daily_sales_dataset(star: StarSchema) -> DataFrame:
    """Return facts with date, top-level category, current brand and seller, and delivery terms."""
    delivery_columns = ("order_route", "freeship_campaign", "is_express_delivery")
    attributes = {BRAND: ["brand_name"], SELLER: ["seller_name"]}
    enriched = star.described_facts(
        ["category_level_1", *delivery_columns, "is_verified"], attributes
    )
    # The date dimension has a fixed 4,018 rows, so it is safe to broadcast.
    return enriched.join(
        broadcast(build_date_dimension(enriched.sparkSession)), "full_date", "left"
    ).select(
        "product_id",
        "extracted_at",
        "full_date",
        "day_of_week",
        "is_weekend",
        "category_level_1",
        "brand_name",
        "seller_name",
        *delivery_columns,
        "is_verified",
        "price",
        *_sales_columns(),
    )


def product_detail_dataset(star: StarSchema) -> DataFrame:
    """Return facts joined with the current product, brand, seller and category attributes."""
    measures = ("discount_rate", "rating_average", "review_count")
    attributes = {
        dimension: dimension.attributes for dimension in (BRAND, SELLER, CATEGORY)
    }
    enriched = star.described_facts(
        measures, {PRODUCT: ["name", "sku", "origin"], **attributes}
    )
    return enriched.select(
        "product_id",
        "extracted_at",
        col("name").alias("product_name"),
        "sku",
        "origin",
        "brand_id",
        "brand_name",
        "seller_id",
        "seller_name",
        "is_from_official_store",
        "primary_category_path",
        "primary_category_name",
        "price",
        *measures,
        "quantity_sold",
        *_sales_columns(),
    )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_dataset_views(star: StarSchema) -> None:
    """Register both datasets as temporary views for SQL queries."""
    register_view(daily_sales_dataset(star), DAILY_SALES_VIEW)
    register_view(product_detail_dataset(star), PRODUCT_DETAIL_VIEW)


def _sales_columns() -> list[Column]:
    return [
        col("units").alias(INCREMENT_COLUMN),
        col("revenue").alias("revenue_estimate"),
    ]
