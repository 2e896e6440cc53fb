"""Registry of the reports that can be run against a warehouse by name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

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
from shelftally.ingest import drift, pages, stats, tree
from shelftally.learning import absences, categories, demand, sellers
from shelftally.models.staging import rejected_rows
from shelftally.models.star import StarSchema, StoredStarSchema
from shelftally.quality import profiles
from shelftally.sources.inputs import Crawl
from shelftally.sources.warehouse import Warehouse

STAR_REPORTS: dict[str, Callable[[StarSchema], DataFrame]] = {
    "daily_sales": sales.daily_sales,
    "today_totals": sales.today_totals,
    "sales_growth": sales.sales_growth,
    "active_products": sales.active_products,
    "sales_breakdown": sales.sales_breakdown,
    "verified_revenue_share": sales.verified_revenue_share,
    "delivery_sales_mix": sales.delivery_sales_mix,
    "sales_cube": sales.sales_cube,
    "top_product_days": rankings.top_product_days,
    "top_products": rankings.top_products,
    "top_brands": rankings.top_brands,
    "top_sellers": rankings.top_sellers,
    "top_categories": rankings.top_categories,
    "trending_products": rankings.trending_products,
    "product_revenue_classes": rankings.product_revenue_classes,
    "weighted_price_trend": pricing.weighted_price_trend,
    "price_changes": pricing.price_changes,
    "discount_band_sales": pricing.discount_band_sales,
    "revenue_bridge": pricing.revenue_bridge,
    "observed_products": coverage.observed_products,
    "coverage_rate": coverage.coverage_rate,
    "coverage_revenue_alerts": coverage.coverage_revenue_alerts,
    "catalog_churn": coverage.catalog_churn,
    "crawl_gaps": coverage.crawl_gaps,
    "strict_daily_sales": coverage.strict_daily_sales,
    "gap_spread_sales": coverage.gap_spread_sales,
    "counter_reconciliation": counters.counter_reconciliation,
    "counter_anomalies": counters.counter_anomalies,
    "corrected_daily_sales": counters.corrected_daily_sales,
    "fact_product_daily": products.fact_product_daily,
    "product_rolling_sales": products.product_rolling_sales,
    "daily_sales_dataset": datasets.daily_sales_dataset,
    "product_detail_dataset": datasets.product_detail_dataset,
    "approx_rolling_coverage": lambda s: sketches.rolling_coverage(
        sketches.coverage_sketches(s)
    ),
    "approx_price_quantiles": sketches.price_quantiles,
    "forecast_product_units": lambda s: demand.forecast_units(
        s, s.run_day - timedelta(7)
    ),
    "price_elasticity": demand.price_elasticity,
    "seller_segments": sellers.segments,
    "seller_revenue_anomalies": sellers.revenue_anomalies,
}

# These reports read the raw folder because they need data that the marts overwrite or omit.
RAW_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "rejected_rows": rejected_rows,
    "staging_default_profile": profiles.default_shares,
    "surrogate_key_collisions": profiles.key_collisions,
    "product_attribute_history": products.attribute_history,
    "brand_identity_groups": hierarchies.brand_groups,
    "approx_heavy_brands": sketches.heavy_brands,
    "classify_product_category": lambda df: categories.classify_products(
        categories.labelled_products(df)
    ),
    "missing_product_return_odds": absences.past_return_odds,
    "current_return_odds": absences.current_return_odds,
}

CRAWL_REPORTS: dict[str, Callable[[StarSchema, Crawl], DataFrame]] = {
    "leaf_categories": lambda _, crawl: tree.find_leaf_categories(crawl),
    "category_closure": lambda _, crawl: tree.build_category_closure(crawl.edges),
    "category_tree_changes": lambda _, crawl: tree.detect_parent_changes(crawl.edges),
    "category_subtree_sales": lambda star, crawl: hierarchies.subtree_sales(
        star, crawl.edges
    ),
    "listing_page_audit": lambda _, crawl: pages.audit_crawl(crawl).select(
        pages.PAGE_AUDIT_COLUMNS
    ),
    "listing_field_drift": lambda _, crawl: drift.detect_schema_drift(crawl),
    "ingest_category_stats": lambda _, crawl: stats.crawl_stats_by_category(crawl),
    "ingest_day_stats": lambda _, crawl: stats.crawl_stats_by_day(crawl),
    "missed_product_causes": lambda _, crawl: stats.find_missing_products(crawl),
}

REPORT_NAMES = sorted([*STAR_REPORTS, *RAW_REPORTS, *CRAWL_REPORTS])


def report(warehouse: Warehouse, name: str, crawl: Crawl | None = None) -> DataFrame:
    """Build the named report from the warehouse's marts or raw files, or from ``crawl``."""
    if name in STAR_REPORTS:
        return STAR_REPORTS[name](StoredStarSchema(warehouse))
    if name in RAW_REPORTS:
        return RAW_REPORTS[name](warehouse.raw.read())
    if crawl is None and name in CRAWL_REPORTS:
        raise ValueError(f"{name} reads the crawl tables, so it needs an input folder.")
    return CRAWL_REPORTS[name](StoredStarSchema(warehouse), crawl)
