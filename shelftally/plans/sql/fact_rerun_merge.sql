WITH latest AS (
    SELECT
        *,
        product_id || strftime(extracted_at, '%Y-%m-%d %H:%M:%S.%f') AS text,
        count(*) OVER (PARTITION BY product_id, extracted_at) AS copies
    FROM stored_snapshots
    QUALIFY row_number() OVER (PARTITION BY product_id, extracted_at ORDER BY loaded_at DESC) = 1
), texts AS (
    SELECT text FROM latest
)
SELECT
    hash AS snapshot_id, product_id, extracted_at, seller_id, brand_id, date_id, price,
    quantity_sold, loaded_at, copies
FROM latest JOIN ${text_hashes} USING (text)
