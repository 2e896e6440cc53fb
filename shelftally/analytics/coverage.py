"""Catalogue coverage per crawl, which limits the accuracy of the sales estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    greatest,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from shelftally.functions.measures import LOOKBACK_DAYS, is_below_percent, total
from shelftally.models.dimensions import PRODUCT
from shelftally.models.star import StarSchema
from shelftally.operators.days import fill_missing_days

_BASELINE_DAYS = 7


def observed_products(star: StarSchema) -> DataFrame:
    """Count distinct products observed per date, including dates outside the date dimension."""
    by_date = star.sightings().groupBy(
        col("extracted_at").cast("date").alias("full_date")
    )
    return by_date.agg(_count_observed_products()).orderBy("full_date")


def coverage_rate(star: StarSchema) -> DataFrame:
    """Return the share of all known products observed per day, including days with no crawl."""
    daily = star.dated_sightings().groupBy("full_date").agg(_count_observed_products())
    total_products = star.members(PRODUCT).agg(count("*")).scalar()
    return (
        fill_missing_days(daily, "full_date")
        .withColumn("universe_products", total_products)
        .withColumn(
            "coverage_rate", try_divide("observed_products", "universe_products")
        )
    )


def coverage_revenue_alerts(
    star: StarSchema, coverage_percent: int = 80, revenue_percent: int = 60
) -> DataFrame:
    """Flag days whose coverage or revenue is below a percentage of its prior 7-day median."""
    product_count = count_if(_is_first_daily_fact()).alias("observed_products")
    daily = (
        star.dated_facts()
        .groupBy("full_date")
        .agg(product_count, total("revenue").alias("revenue"))
    )
    baseline_window = Window.orderBy("full_date").rowsBetween(-_BASELINE_DAYS, -1)

    def rolling_median(column: str) -> Column:
        values = sort_array(collect_list(column).over(baseline_window))
        return when(size(values) == _BASELINE_DAYS, get(values, _BASELINE_DAYS // 2))

    def is_low(column: str, percent: int, baseline: str) -> Column:
        return coalesce(
            is_below_percent(col(column), percent, col(baseline)), lit(False)
        )

    return (
        fill_missing_days(daily, "full_date")
        .withColumn("baseline_products", rolling_median("observed_products"))
        .withColumn("baseline_revenue", rolling_median("revenue"))
        .withColumn(
            "low_coverage",
            is_low("observed_products", coverage_percent, "baseline_products"),
        )
        .withColumn(
            "revenue_drop", is_low("revenue", revenue_percent, "baseline_revenue")
        )
    )


def catalog_churn(star: StarSchema) -> DataFrame:
    """Count new, continuing, returned and missing products per date."""
    last_seen = col("previous_date")
    product_count = col("count")
    product_days = star.dated_facts().filter(_is_first_daily_fact())
    # Only the group with the latest previous_date can come from the previous crawl.
    daily = (
        product_days.groupBy("full_date", last_seen)
        .count()
        .groupBy("full_date")
        .agg(
            total(product_count).alias("observed_products"),
            total(product_count, where=last_seen.isNull()).alias("new_products"),
            F.max(struct(last_seen, product_count)).alias("freshest"),
        )
    )
    date_window = Window.orderBy("full_date")
    observed = col("observed_products")
    from_previous_crawl = col("freshest.previous_date") == lag("full_date").over(
        date_window
    )
    continuing = when(from_previous_crawl, col("freshest.count")).otherwise(0)
    return daily.select(
        "full_date",
        observed,
        "new_products",
        continuing.alias("continuing_products"),
        (observed - col("new_products") - continuing).alias("returned_products"),
        (lag(observed, default=0).over(date_window) - continuing).alias(
            "missing_products"
        ),
    )


def crawl_gaps(star: StarSchema) -> DataFrame:
    """Return each product's crawl gaps, with the counter change and units booked after each."""
    gap_days = datediff("full_date", "previous_date")
    facts_after_gap = star.dated_facts().filter(gap_days > 1)
    return facts_after_gap.select(
        "product_id",
        col("previous_date").alias("last_seen_date"),
        col("full_date").alias("return_date"),
        (gap_days - 1).alias("missed_days"),
        (col("quantity_sold").cast("long") - col("previous_counter")).alias(
            "counter_change"
        ),
        col("units").cast("long").alias("booked_units"),
        (gap_days > LOOKBACK_DAYS).alias("beyond_lookback"),
    )


def strict_daily_sales(star: StarSchema) -> DataFrame:
    """Split daily sales into day-over-day increments and sales carried over from crawl gaps."""
    is_consecutive = datediff("full_date", "previous_date").eqNullSafe(1)
    by_date = star.dated_facts().groupBy("full_date")
    return by_date.agg(
        count_if(is_consecutive).alias("strict_products"),
        total("units", where=is_consecutive).alias("strict_units"),
        total("revenue", where=is_consecutive).alias("strict_revenue"),
        total("units", where=~is_consecutive).alias("carried_units"),
        total("revenue", where=~is_consecutive).alias("carried_revenue"),
    )


def gap_spread_sales(star: StarSchema) -> DataFrame:
    """Return sales per date and seller, allocating each gap's units evenly across its days.

    Units remain integers: the remainder is allocated to the last days of the gap.
    """
    units = col("units")
    gap_days = col("gap")
    days_back = col("days_back")
    daily_units = expr("units DIV gap") + (days_back < units % gap_days).cast("int")
    return (
        star.dated_facts("seller_id")
        .filter(units > 0)
        .withColumn("gap", greatest(datediff("full_date", "previous_date"), lit(1)))
        .withColumn("days_back", explode(sequence(lit(0), least(gap_days, units) - 1)))
        .groupBy(date_sub("full_date", days_back).alias("full_date"), "seller_id")
        .agg(
            total(daily_units).alias("units_sold"),
            total(daily_units * col("price")).alias("revenue"),
        )
    )


def _is_first_daily_fact() -> Column:
    """Match the first fact per product and date, to count products without a second shuffle."""
    return ~col("previous_date").eqNullSafe(col("full_date"))


def _count_observed_products() -> Column:
    return count_distinct("product_id").alias("observed_products")
