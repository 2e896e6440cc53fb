"""Reports computed from the raw files in a data folder, without building the marts first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftally.analytics import (
    counters,
    coverage,
    datasets,
    hierarchies,
    pricing,
    products,
    rankings,
    sales,
    sketches,
)
from shelftally.models.star import RawStarSchema
from shelftally.sources.inputs import read_input
from shelftally.sources.warehouse import Warehouse


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated daily units and revenue for the main trend chart."""
    return sales.daily_sales(RawStarSchema.read(spark, data_dir))


def today_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue on the date of the latest file, for the KPI tiles."""
    return sales.today_totals(RawStarSchema.read(spark, data_dir))


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in units and revenue from one observed day to the next."""
    return sales.sales_growth(RawStarSchema.read(spark, data_dir))


def active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products with at least one sale, per day and to date."""
    return sales.active_products(RawStarSchema.read(spark, data_dir))


def sales_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue by date, top-level category, brand name and seller name."""
    return sales.sales_breakdown(RawStarSchema.read(spark, data_dir))


def verified_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of revenue from verified listings."""
    return sales.verified_revenue_share(RawStarSchema.read(spark, data_dir))


def delivery_sales_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekday and weekend revenue by delivery terms."""
    return sales.delivery_sales_mix(RawStarSchema.read(spark, data_dir))


def top_product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (date, product) pairs by units sold."""
    return rankings.top_product_days(RawStarSchema.read(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by units sold."""
    return rankings.top_products(RawStarSchema.read(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 brand names by revenue."""
    return rankings.top_brands(RawStarSchema.read(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sellers by revenue."""
    return rankings.top_sellers(RawStarSchema.read(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 categories by revenue at each of the four levels."""
    return rankings.top_categories(RawStarSchema.read(spark, data_dir))


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products per top-level category by week-over-week gain in units."""
    return rankings.trending_products(RawStarSchema.read(spark, data_dir))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes at 80% and 95% cumulative share."""
    return rankings.product_revenue_classes(RawStarSchema.read(spark, data_dir))


def weighted_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sales-weighted average price per category."""
    return pricing.weighted_price_trend(RawStarSchema.read(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price change with the product's units sold in the week before and after."""
    return pricing.price_changes(RawStarSchema.read(spark, data_dir))


def discount_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by top-level category and discount band."""
    return pricing.discount_band_sales(RawStarSchema.read(spark, data_dir))


def observed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct products in the fact table for each crawl date."""
    return coverage.observed_products(RawStarSchema.read(spark, data_dir))


def coverage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of all known products observed on each day."""
    return coverage.coverage_rate(RawStarSchema.read(spark, data_dir))


def coverage_revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with low crawl coverage or an abnormal drop in revenue."""
    return coverage.coverage_revenue_alerts(RawStarSchema.read(spark, data_dir))


def catalog_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily change in coverage into new, returning and missing products."""
    return coverage.catalog_churn(RawStarSchema.read(spark, data_dir))


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's crawl gaps, with the sales booked at the next observation."""
    return coverage.crawl_gaps(RawStarSchema.read(spark, data_dir))


def strict_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split daily sales into day-over-day increments and sales carried over from crawl gaps."""
    return coverage.strict_daily_sales(RawStarSchema.read(spark, data_dir))


def gap_spread_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per seller, allocating each crawl gap's units evenly across its days."""
    return coverage.gap_spread_sales(RawStarSchema.read(spark, data_dir))


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each product's booked sales with the change in its counter."""
    return counters.counter_reconciliation(RawStarSchema.read(spark, data_dir))


def counter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counters that decreased, dropped to zero or rebounded, with any overstated sales."""
    return counters.counter_anomalies(RawStarSchema.read(spark, data_dir))


def product_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 7-day and 30-day sales for every snapshot."""
    return products.product_rolling_sales(RawStarSchema.read(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the totals for every combination of the dashboard's filters."""
    cube = sales.sales_cube(RawStarSchema.read(spark, data_dir))
    return Warehouse.temporary(spark).store("sales_cube", cube)


def fact_product_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the dense fact table with one row per product and calendar day."""
    dense_facts = products.fact_product_daily(RawStarSchema.read(spark, data_dir))
    return Warehouse.temporary(spark).store("fact_product_daily", dense_facts)


def product_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each product's name, seller, brand and category."""
    return products.attribute_history(read_input(spark, data_dir, "raw_products"))


def daily_sales_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level sales dataset and register it as the view ``ds_daily_sales``."""
    dataset = datasets.daily_sales_dataset(RawStarSchema.read(spark, data_dir))
    return datasets.register_view(dataset, datasets.DAILY_SALES_VIEW)


def product_detail_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level product dataset and register it as the view ``ds_product_detail``."""
    dataset = datasets.product_detail_dataset(RawStarSchema.read(spark, data_dir))
    return datasets.register_view(dataset, datasets.PRODUCT_DETAIL_VIEW)


def category_subtree_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales through every level of the latest category tree."""
    edges = read_input(spark, data_dir, "category_edges")
    return hierarchies.subtree_sales(RawStarSchema.read(spark, data_dir), edges)


def brand_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group real and synthetic brand ids that resolve to the same brand through shared names."""
    return hierarchies.brand_groups(read_input(spark, data_dir, "raw_products"))


def approx_rolling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate 1-day and 30-day distinct product counts."""
    daily = sketches.coverage_sketches(RawStarSchema.read(spark, data_dir))
    return sketches.rolling_coverage(
        Warehouse.temporary(spark).store("coverage_sketches", daily)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quantiles per day and top-level category."""
    return sketches.price_quantiles(RawStarSchema.read(spark, data_dir))


def approx_heavy_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter brands: all with at least 2% of a category's listings, none below 1%."""
    return sketches.heavy_brands(read_input(spark, data_dir, "raw_products"))


def corrected_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with and without the spikes caused by missing counters."""
    return counters.corrected_daily_sales(RawStarSchema.read(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's weekly revenue change into volume, price and assortment effects."""
    return pricing.revenue_bridge(RawStarSchema.read(spark, data_dir))
