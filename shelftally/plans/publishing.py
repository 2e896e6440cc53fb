"""Keep the catalog in sync with the warehouse so dashboards and SQL can use stable names."""

from __future__ import annotations

from shelftally.functions.keys import DELIVERY_ATTRIBUTES
from shelftally.models.dimensions import DELIVERY
from shelftally.models.staging import DEFAULTS, UNKNOWN
from shelftally.sources import catalog
from shelftally.sources.warehouse import MARTS, STAGING, Warehouse

_DAILY_SALES_SQL = f"""
    SELECT f.product_id, f.extracted_at, d.full_date, d.day_of_week, d.is_weekend,
        coalesce(c.category_level_1, '{UNKNOWN}') AS category_level_1, b.brand_name, s.seller_name,
        coalesce(t.order_route, '{DEFAULTS["order_route"]}') AS order_route,
        coalesce(t.freeship_campaign, '{DEFAULTS["freeship_campaign"]}') AS freeship_campaign,
        coalesce(t.is_express_delivery, false) AS is_express_delivery,
        f.is_verified, f.price,
        coalesce(f.estimated_sold_increment, 0) AS estimated_sold_increment,
        coalesce(f.estimated_sold_increment, 0) * f.price AS revenue_estimate
    FROM facts.fact_product_snapshot f
    LEFT JOIN dimensions.dim_date d ON f.snapshot_date = d.full_date
    LEFT JOIN dimensions.dim_category c ON f.category_id = c.category_id
    LEFT JOIN dimensions.dim_brand b ON f.brand_id = b.brand_id
    LEFT JOIN dimensions.dim_seller s ON f.seller_id = s.seller_id
    LEFT JOIN (
        SELECT xxhash64({", ".join(DELIVERY_ATTRIBUTES)}) AS terms_key, *, 1 AS place
        FROM dimensions.dim_delivery
        UNION ALL
        SELECT delivery_id, *,
            row_number() OVER (PARTITION BY delivery_id ORDER BY {", ".join(DELIVERY.identity)})
        FROM dimensions.dim_delivery
    ) t ON coalesce(f.delivery_terms_id, f.delivery_id) = t.terms_key AND t.place = 1
"""

_PRODUCT_DETAIL_SQL = f"""
    SELECT f.product_id, f.extracted_at, p.name AS product_name, p.sku, p.origin,
        f.brand_id, b.brand_name, f.seller_id, s.seller_name, s.is_from_official_store,
        coalesce(c.primary_category_path, '{UNKNOWN}') AS primary_category_path,
        coalesce(c.primary_category_name, '{UNKNOWN}') AS primary_category_name,
        f.price, f.discount_rate, f.rating_average, f.review_count, f.quantity_sold,
        coalesce(f.estimated_sold_increment, 0) AS estimated_sold_increment,
        coalesce(f.estimated_sold_increment, 0) * f.price AS revenue_estimate
    FROM facts.fact_product_snapshot f
    LEFT JOIN dimensions.dim_product p ON f.product_id = p.product_id
    LEFT JOIN dimensions.dim_brand b ON f.brand_id = b.brand_id
    LEFT JOIN dimensions.dim_seller s ON f.seller_id = s.seller_id
    LEFT JOIN dimensions.dim_category c ON f.category_id = c.category_id
"""

DATASET_VIEWS = {
    "datasets.ds_daily_sales": _DAILY_SALES_SQL,
    "datasets.ds_product_detail": _PRODUCT_DETAIL_SQL,
}


def register_warehouse(warehouse: Warehouse) -> list[str]:
    """Register the stored tables and persistent dataset views, and return their names."""
    spark = warehouse.spark
    spark.sql("CREATE DATABASE IF NOT EXISTS datasets")
    for view in DATASET_VIEWS:
        spark.sql(f"DROP VIEW IF EXISTS {view}")
    registered_names = catalog.register_tables(warehouse)
    if all(warehouse.table(name).location() for name in MARTS.keys() - {STAGING}):
        for view, query in DATASET_VIEWS.items():
            spark.sql(f"CREATE VIEW {view} AS {query}")
        registered_names += DATASET_VIEWS
    return registered_names


def refresh_catalog(warehouse: Warehouse) -> None:
    """Refresh catalog locations and partitions after a job, if this warehouse is registered."""
    if catalog.is_registered(warehouse):
        register_warehouse(warehouse)
