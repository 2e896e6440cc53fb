"""Best-seller rankings. Every ranking has a unique tiebreaker, so results are deterministic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    max_by,
    posexplode,
    try_divide,
    when,
)

from shelftally.analytics.sales import sales_totals
from shelftally.functions.categories import path_levels
from shelftally.functions.measures import is_below_percent, total
from shelftally.models.dimensions import BRAND, PRODUCT, SELLER, Dimension
from shelftally.models.star import StarSchema
from shelftally.operators.ranking import with_running_totals, top_k, top_k_per_group
from shelftally.session import materialize

TOP_K = 20


def top_product_days(star: StarSchema, k: int = TOP_K) -> DataFrame:
    """Return the all-time top ``k`` (date, product) pairs by units sold."""
    measures = ("daily_units_sold", "estimated_revenue")
    product_days = (
        star.facts().groupBy("full_date", "product_id").agg(*sales_totals(*measures))
    )
    order = [desc("daily_units_sold"), asc_nulls_last("full_date"), "product_id"]
    return _join_dimension_names(
        star, top_k(product_days, order, k, "sales_rank"), PRODUCT, "name"
    ).select(
        "sales_rank",
        "full_date",
        "product_id",
        col("name").alias("product_name"),
        *measures,
    )


def top_products(star: StarSchema, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` products by units sold, with their revenue and sales-weighted price."""
    products = (
        star.facts()
        .groupBy("product_id")
        .agg(*sales_totals(revenue="estimated_revenue"))
    )
    ranked = top_k(products, [desc("units_sold"), "product_id"], k, "sales_rank")
    return _join_dimension_names(star, ranked, PRODUCT, "name").select(
        "sales_rank",
        "product_id",
        col("name").alias("product_name"),
        "units_sold",
        "estimated_revenue",
        try_divide("estimated_revenue", "units_sold").alias("weighted_price"),
    )


def top_sellers(star: StarSchema, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` sellers by revenue. Sellers that share a name are ranked separately."""
    sellers = (
        star.facts("seller_id")
        .groupBy("seller_id")
        .agg(*sales_totals(revenue="estimated_revenue"))
    )
    ranked = top_k(sellers, [desc("estimated_revenue"), "seller_id"], k, "sales_rank")
    enriched = _join_dimension_names(star, ranked, SELLER, "seller_name")
    return enriched.select(
        "sales_rank", "seller_id", "seller_name", "units_sold", "estimated_revenue"
    )


def top_brands(star: StarSchema, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` brand names by revenue. Ids that share a name are combined."""
    star = star.prepared([], {BRAND: ["brand_name"]})
    sales_by_id = star.facts("brand_id").groupBy("brand_id").agg(*sales_totals("units"))
    by_name = star.describe(sales_by_id, BRAND, "brand_name").groupBy("brand_name")
    brands = by_name.agg(*sales_totals(revenue="estimated_revenue"))
    return top_k(brands, [desc("estimated_revenue"), "brand_name"], k, "sales_rank")


def top_categories(star: StarSchema, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` categories by revenue at each level of the flattened hierarchy."""
    path = "primary_category_path"
    categories = (
        star.facts(path)
        .groupBy(path)
        .agg(*sales_totals("units"))
        .select(
            "units",
            "revenue",
            posexplode(path_levels(path)).alias("offset", "category"),
        )
        .groupBy((col("offset") + 1).alias("category_level"), "category")
        .agg(*sales_totals(revenue="estimated_revenue"))
    )
    order = [desc("estimated_revenue"), "category"]
    return top_k_per_group(categories, "category_level", order, k, "sales_rank")


def trending_products(star: StarSchema, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` products per top-level category by week-over-week gain in units."""
    is_current_week = col("full_date") > star.run_day - timedelta(7)
    products = (
        star.dated_facts("category_level_1", since=star.run_day - timedelta(13))
        .filter(col("full_date") <= star.run_day)
        .groupBy("product_id")
        .agg(
            max_by("category_level_1", "extracted_at").alias("category_level_1"),
            total("units", where=is_current_week).alias("units_this_week"),
            total("units", where=~is_current_week).alias("units_last_week"),
        )
        .withColumn("units_gain", col("units_this_week") - col("units_last_week"))
        .filter(col("units_gain") > 0)
    )
    order = [desc("units_gain"), "product_id"]
    return top_k_per_group(products, "category_level_1", order, k, "trend_rank")


def product_revenue_classes(
    star: StarSchema, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    products = star.facts().groupBy("product_id").agg(total("revenue").alias("revenue"))
    ranked = with_running_totals(products, [desc("revenue"), "product_id"], "revenue")
    preceding_total = col("running_total") - col("revenue")
    grand_total = col("grand_total")
    revenue_class = (
        when(is_below_percent(preceding_total, a_percent, grand_total), "A")
        .when(is_below_percent(preceding_total, b_percent, grand_total), "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue",
        col("rank").alias("revenue_rank"),
        col("running_total").alias("cumulative_revenue"),
        revenue_class.alias("revenue_class"),
    )


def _join_dimension_names(
    star: StarSchema, ranked: DataFrame, dimension: Dimension, name_column: str
) -> DataFrame:
    """Join dimension names onto a top-k result.

    The dimension is computed only for the ranked keys, so both sides have at most ``k`` rows.
    """
    ranked = materialize(ranked)
    keys = [row[0] for row in ranked.select(dimension.key).collect()]
    members = star.members(dimension, name_column).filter(col(dimension.key).isin(keys))
    return ranked.join(broadcast(members), dimension.key, "left").orderBy("sales_rank")
