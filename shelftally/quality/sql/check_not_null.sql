WITH cells AS (
    SELECT
        'raw_products' AS table_name,
        unnest(['id', 'seller_id', 'price', 'extracted_at']) AS column_name,
        file_day AS load_day,
        unnest([id IS NULL, seller_id IS NULL, price IS NULL, extracted_at IS NULL]) AS is_null
    FROM raw_products
    UNION ALL
    SELECT
        'stored_snapshots',
        unnest(['product_id', 'seller_id', 'brand_id', 'date_id']),
        loaded_at::DATE,
        unnest([product_id IS NULL, seller_id IS NULL, brand_id IS NULL, date_id IS NULL])
    FROM stored_snapshots
)
SELECT
    table_name, column_name, load_day,
    count(*) AS row_count,
    count(*) FILTER (is_null) AS failures,
    NOT bool_or(is_null) AS passed
FROM cells
GROUP BY ALL
