"""Sales-weighted price and discount reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, floor, lag, try_divide

from shelftally.analytics.sales import sales_totals
from shelftally.functions.measures import total
from shelftally.models.star import StarSchema
from shelftally.operators.series import rolling_sum_by_day


def weighted_price_trend(
    star: StarSchema, by: str = "primary_category_path"
) -> DataFrame:
    """Return the sales-weighted average price per date and ``by`` value; null if nothing sold."""
    totals = star.dated_facts(by).groupBy("full_date", by).agg(*sales_totals())
    return totals.select(
        "full_date",
        by,
        "units_sold",
        try_divide("revenue", "units_sold").alias("weighted_price"),
        expr("revenue DIV nullif(units_sold, 0)").alias("weighted_price_whole"),
    )


def price_changes(star: StarSchema, days: int = 7) -> DataFrame:
    """Return each price change with the product's units sold in the ``days`` before and after.

    The change date is included in ``units_after``.
    """
    product_window = Window.partitionBy("product_id").orderBy("full_date")
    old_price = col("old_price")
    new_price = col("price")
    window_columns = {
        "old_price": lag(new_price).over(product_window),
        "units_before": rolling_sum_by_day(
            "units", "product_id", "full_date", -days, -1
        ),
        "units_after": rolling_sum_by_day(
            "units", "product_id", "full_date", 0, days - 1
        ),
    }
    changes = (
        star.dated_facts().withColumns(window_columns).filter(old_price != new_price)
    )
    return changes.select(
        "product_id",
        col("full_date").alias("change_date"),
        old_price,
        new_price.alias("new_price"),
        ((new_price - old_price) / old_price).alias("change_rate"),
        "units_before",
        "units_after",
    )


def discount_band_sales(star: StarSchema, width: int = 10) -> DataFrame:
    """Aggregate sales by top-level category and discount band of ``width`` percentage points."""
    band = (floor(col("discount_rate") / width) * width).alias("band_start")
    product_sales = (
        star.facts("category_level_1", "discount_rate", "discount")
        .groupBy("category_level_1", band, "product_id")
        .agg(
            count("*").alias("days"),
            *sales_totals("units"),
            total(col("units") * col("discount")).alias("given"),
        )
    )
    return product_sales.groupBy("category_level_1", "band_start").agg(
        total("days").alias("product_days"),
        count("*").alias("products"),
        *sales_totals(),
        total("given").alias("discount_given"),
    )


def revenue_bridge(star: StarSchema, days: int = 7) -> DataFrame:
    """Decompose each top-level category's revenue change between the last two periods of ``days``.

    For a product sold in both periods, the volume effect is its change in units times its prior
    weighted price, truncated to whole currency units, and the price effect is the residual.
    Products sold in only one period count toward the started or stopped effect. The four effects
    sum exactly to the revenue change.
    """
    is_current_period = col("full_date") > star.run_day - timedelta(days)
    product_sales = (
        star.dated_facts(
            "category_level_1", since=star.run_day - timedelta(2 * days - 1)
        )
        .filter(col("full_date") <= star.run_day)
        .groupBy("category_level_1", "product_id")
        .agg(
            total("units", where=~is_current_period).alias("units_before"),
            total("units", where=is_current_period).alias("units_now"),
            total("revenue", where=~is_current_period).alias("before"),
            total("revenue", where=is_current_period).alias("now"),
        )
    )
    sold_in_prior = col("units_before") > 0
    sold_in_current = col("units_now") > 0
    volume_effect = expr(
        "(CAST(before AS DECIMAL(19)) * (units_now - units_before)) DIV units_before"
    )
    change = col("now") - col("before")
    return product_sales.groupBy("category_level_1").agg(
        total("before").alias("revenue_before"),
        total(volume_effect, where=sold_in_prior & sold_in_current).alias(
            "volume_effect"
        ),
        total(change - volume_effect, where=sold_in_prior & sold_in_current).alias(
            "price_effect"
        ),
        total(change, where=~sold_in_prior).alias("started_effect"),
        total(change, where=~sold_in_current).alias("stopped_effect"),
        total("now").alias("revenue_now"),
    )
