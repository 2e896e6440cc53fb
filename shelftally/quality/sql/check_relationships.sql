WITH orphans (column_name, key_value, loaded_at) AS (
    SELECT 'product_id', product_id, loaded_at
    FROM stored_snapshots ANTI JOIN stored_products USING (product_id)
    UNION ALL
    SELECT 'seller_id', seller_id, loaded_at
    FROM stored_snapshots ANTI JOIN stored_sellers USING (seller_id)
    UNION ALL
    SELECT 'brand_id', brand_id, loaded_at
    FROM stored_snapshots ANTI JOIN stored_brands USING (brand_id)
    UNION ALL
    SELECT 'date_id', date_id, loaded_at
    FROM stored_snapshots
    WHERE date_id NOT IN (SELECT date_id FROM ${dim_date_build})
)
SELECT
    column_name, key_value,
    count(*) AS orphan_rows,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM orphans
GROUP BY ALL
