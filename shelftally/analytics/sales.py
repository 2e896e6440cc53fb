"""Units and revenue over time and by segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    trunc,
    try_divide,
    when,
)

from shelftally.functions.dates import is_weekend
from shelftally.functions.measures import total
from shelftally.models.dimensions import BRAND, SELLER
from shelftally.models.star import StarSchema


def sales_totals(units: str = "units_sold", revenue: str = "revenue") -> list[Column]:
    """Return aggregate expressions that sum units and revenue, with the given aliases."""
    return [total("units").alias(units), total("revenue").alias(revenue)]


def daily_sales(star: StarSchema) -> DataFrame:
    """Aggregate units and revenue by date.

    Facts outside the date dimension are grouped into a final row with a null date.
    """
    aggs = sales_totals("daily_units_sold", "estimated_daily_revenue")
    return (
        star.facts()
        .groupBy("full_date")
        .agg(*aggs)
        .orderBy(asc_nulls_last("full_date"))
    )


def today_totals(star: StarSchema, day: date | None = None) -> DataFrame:
    """Return one row with the units and revenue for ``day``, which defaults to the run day."""
    day = day or star.run_day
    facts = star.facts(since=day).filter(col("full_date") == day)
    return facts.agg(
        lit(day).alias("full_date"), *sales_totals(revenue="estimated_revenue")
    )


def sales_growth(star: StarSchema) -> DataFrame:
    """Return the change in units and revenue from one observed date to the next."""
    date_window = Window.orderBy("full_date")
    units = col("units_sold")
    revenue = col("revenue")
    prev_units = lag(units).over(date_window)
    prev_revenue = lag(revenue).over(date_window)
    daily = star.dated_facts().groupBy("full_date").agg(*sales_totals())
    return daily.select(
        "full_date",
        lag("full_date").over(date_window).alias("previous_date"),
        units,
        revenue,
        (units - prev_units).alias("units_change"),
        (revenue - prev_revenue).alias("revenue_change"),
        try_divide(units - prev_units, prev_units).alias("units_growth"),
        try_divide(revenue - prev_revenue, prev_revenue).alias("revenue_growth"),
    )


def active_products(star: StarSchema) -> DataFrame:
    """Count distinct products with at least one sale, per date and cumulatively."""
    has_sales = col("units") > 0
    first_sale_date = F.min(when(has_sales, col("full_date"))).over(
        Window.partitionBy("product_id")
    )
    product_days = (
        star.dated_facts()
        .groupBy("product_id", "full_date")
        .agg(*sales_totals("units"))
    )
    daily = (
        product_days.withColumn("is_first", col("full_date") == first_sale_date)
        .groupBy("full_date")
        .agg(
            count_if(has_sales).alias("active_products"),
            count_if("is_first").alias("first_sales"),
        )
    )
    cumulative_count = F.sum("first_sales").over(Window.orderBy("full_date"))
    return daily.select(
        "full_date", "active_products", cumulative_count.alias("active_to_date")
    )


def sales_breakdown(star: StarSchema) -> DataFrame:
    """Sum units and revenue by date, top-level category and current brand and seller names."""
    attributes = {BRAND: ["brand_name"], SELLER: ["seller_name"]}
    enriched = star.described_facts(["category_level_1"], attributes)
    by_segment = enriched.groupBy(
        "full_date", "category_level_1", "brand_name", "seller_name"
    )
    return by_segment.agg(*sales_totals("daily_units_sold", "estimated_daily_revenue"))


def verified_revenue_share(star: StarSchema) -> DataFrame:
    """Return the share of total revenue from verified and unverified listings."""
    aggs = sales_totals(revenue="estimated_revenue")
    totals = star.facts("is_verified").groupBy("is_verified").agg(*aggs)
    return totals.withColumn("revenue_share", _share_of_total("estimated_revenue"))


def delivery_sales_mix(star: StarSchema) -> DataFrame:
    """Break down weekday and weekend revenue by delivery terms."""
    delivery_columns = (
        "order_route",
        "freeship_campaign",
        "is_express_delivery",
        "is_nextday_delivery",
    )
    return (
        star.dated_facts(*delivery_columns)
        .groupBy(is_weekend(col("full_date")).alias("is_weekend"), *delivery_columns)
        .agg(count("*").alias("product_days"), *sales_totals())
        .withColumn("revenue_share", _share_of_total("revenue", "is_weekend"))
    )


def sales_cube(star: StarSchema) -> DataFrame:
    """Build a sales cube over month, category, seller and verified flag; null means all values."""
    segments = ("category_level_1", "seller_id", "is_verified")
    # The cube expands each row into 16 grouping sets, so pre-aggregate by product and month.
    product_months = (
        star.dated_facts(*segments)
        .groupBy(
            "product_id", trunc("full_date", "month").alias("month_start"), *segments
        )
        .agg(*sales_totals("units"))
    )
    active_count = count_distinct(when(col("units") > 0, col("product_id")))
    cube = product_months.cube("month_start", *segments)
    return cube.agg(*sales_totals(), active_count.alias("active_products"))


def _share_of_total(column: str, *partition_by: str) -> Column:
    return try_divide(column, F.sum(column).over(Window.partitionBy(*partition_by)))
