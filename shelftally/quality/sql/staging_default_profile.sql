WITH cells AS (
    UNPIVOT (
        SELECT
            file_day,
            COLUMNS([
                'price', 'original_price', 'discount', 'discount_rate', 'rating_average',
                'review_count', 'quantity_sold'
            ]) = 0,
            brand_id = -1 AS brand_id,
            freeship_campaign = 'none' AS freeship_campaign,
            COLUMNS([
                'sku', 'name', 'url_key', 'url_path', 'thumbnail_url', 'origin', 'seller_name',
                'brand_name', 'primary_category_path', 'primary_category_name', 'order_route',
                'fastest_delivery_time'
            ]) = 'unknown'
        FROM ${staged_rows}
    ) ON COLUMNS(* EXCLUDE (file_day)) INTO NAME column_name VALUE is_default
)
SELECT
    file_day, column_name,
    count(*) AS staged_rows,
    count(*) FILTER (is_default) AS default_rows,
    count(*) FILTER (is_default) / count(*) AS default_share
FROM cells
GROUP BY ALL
