WITH batch AS MATERIALIZED (
    FROM ${keyed_staged_rows} WHERE file_day = ${run_day}
), marts (table_name, keys) AS (
    VALUES
        ('stg_products', (SELECT list(product_id) FROM batch)),
        ('dim_product', (SELECT list(DISTINCT product_id) FROM batch)),
        ('dim_brand', (SELECT list(DISTINCT brand_id) FROM batch)),
        ('dim_seller', (SELECT list(DISTINCT seller_id) FROM batch)),
        ('dim_category', (SELECT list(DISTINCT category_id) FROM batch)),
        ('dim_delivery', (SELECT list(delivery_id) FROM (
            SELECT DISTINCT delivery_id, order_route, freeship_campaign, fastest_delivery_time FROM batch
        ))),
        ('dim_date', (SELECT list(date_id) FROM ${dim_date_build})),
        ('fact_product_snapshot', (SELECT list(snapshot_id) FROM batch WHERE price > 0))
)
SELECT
    table_name,
    coalesce(len(keys), 0) AS row_count,
    coalesce(len(list_distinct(keys)), 0) AS distinct_keys,
    list_min(keys) AS min_key,
    list_max(keys) AS max_key
FROM marts
