-- Staging leaves no nulls and every fact's members are merged with it, so only uniqueness can fail.
WITH keyed AS MATERIALIZED (
    FROM ${keyed_staged_rows}
), declared (table_name, column_names, test_names) AS (
    VALUES
        ('stg_products', ['product_id'], ['not_null', 'unique']),
        ('stg_products', ['price', 'seller_id', 'extracted_at'], ['not_null']),
        ('dim_product', ['product_id'], ['not_null', 'unique']),
        ('dim_brand', ['brand_id'], ['not_null', 'unique']),
        ('dim_seller', ['seller_id'], ['not_null', 'unique']),
        ('dim_category', ['category_id'], ['not_null', 'unique']),
        ('dim_delivery', ['delivery_id'], ['not_null', 'unique']),
        ('dim_date', ['date_id', 'full_date'], ['not_null', 'unique']),
        ('fact_product_snapshot', ['snapshot_id'], ['not_null', 'unique']),
        ('fact_product_snapshot', ['product_id'], ['not_null']),
        ('fact_product_snapshot', ['product_id', 'seller_id', 'brand_id', 'date_id'], ['relationships'])
), tests AS (
    SELECT table_name, column_name, unnest(test_names) AS test_name
    FROM (SELECT *, unnest(column_names) AS column_name FROM declared)
), repeated (table_name) AS (
    SELECT 'stg_products' FROM keyed WHERE file_day = ${run_day}
    GROUP BY product_id HAVING count(*) > 1
    UNION ALL
    SELECT 'dim_category' FROM keyed
    GROUP BY category_id HAVING count(DISTINCT primary_category_path) > 1
    UNION ALL
    SELECT 'dim_delivery' FROM ${dim_delivery_merge}
    GROUP BY delivery_id HAVING count(*) > 1
    UNION ALL
    SELECT 'fact_product_snapshot' FROM keyed WHERE price > 0
    GROUP BY snapshot_id HAVING count(DISTINCT (product_id, extracted_at)) > 1
)
SELECT tests.*, count(repeated.table_name) AS failures, count(repeated.table_name) = 0 AS passed
FROM tests LEFT JOIN repeated ON repeated.table_name = tests.table_name AND test_name = 'unique'
GROUP BY ALL
