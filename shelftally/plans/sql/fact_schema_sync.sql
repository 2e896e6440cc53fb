WITH batch AS (
    SELECT DISTINCT * FROM ${keyed_staged_rows}
    WHERE price > 0 AND file_day = (SELECT min(file_day) FROM raw_products)
), loaded AS (
    SELECT b.*, greatest(b.quantity_sold - (
        SELECT h.quantity_sold
        FROM stored_snapshots h
        WHERE h.product_id = b.product_id AND h.date_id < b.date_id AND h.extracted_at >= b.file_day - 30
        ORDER BY h.date_id DESC, h.extracted_at DESC, h.loaded_at DESC
        LIMIT 1
    ), 0) AS units
    FROM batch b
    UNION ALL BY NAME
    SELECT * REPLACE (try_cast(seller_id AS INTEGER) AS seller_id, discount_rate::DOUBLE AS discount_rate)
    FROM stored_snapshots
)
FROM ${fact_layout}
