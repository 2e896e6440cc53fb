-- The staged rows of the caller's relation `feed`, followed by brand_source and file_day.
WITH found AS (
    SELECT
        *,
        nullif(regexp_extract(visible_impression_info,
            $$(?:'brand_name'|"brand_name"):\s*('[^']+'|"[^"]+")$$, 1)[2:-2], '') AS impression_brand,
        nullif(regexp_extract(badges_new,
            $$(?s)(?:'code'|"code"):\s*(?:'brand_name'|"brand_name").*?$$
            || $$(?:'text'|"text"):\s*('[^']+'|"[^"]+")$$, 1)[2:-2], '') AS badge_brand,
        nullif(regexp_extract(visible_impression_info,
            $$(?:'origin'|"origin"):\s*('[^']+'|"[^"]+")$$, 1)[2:-2], '') AS impression_origin,
        coalesce(brand_name, impression_brand, badge_brand) AS found_brand,
        [
            CASE WHEN isfinite(x) THEN x END FOR x IN [
                try_cast(regexp_extract(t, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
                FOR t IN [brand_id, discount_rate, rating_average]
            ]
        ] AS decimals
    FROM ${keyed_feed}
    WHERE read_id IS NOT NULL AND read_seller IS NOT NULL AND read_time IS NOT NULL
), texts AS (
    SELECT lower(found_brand) AS text FROM found
)
SELECT
    read_id AS product_id,
    read_seller AS seller_id,
    coalesce(try_cast(round(decimals[1]) AS BIGINT), -2 - abs(hash % 2147483646), -1) AS brand_id,
    coalesce(try_cast(
        regexp_extract(COLUMNS(['price', 'original_price', 'discount']), '^[+-]?\d+$') AS BIGINT
    ), 0),
    coalesce(decimals[2], 0) AS discount_rate,
    coalesce(decimals[3], 0) AS rating_average,
    coalesce(try_cast(regexp_extract(review_count, '^[+-]?\d+$') AS INTEGER), 0) AS review_count,
    coalesce(
        try_cast(regexp_extract(quantity_sold, $$(?:'value'|"value"):\s*(\d+)$$, 1) AS INTEGER),
        try_cast(regexp_extract(quantity_sold, '^[+-]?\d+$') AS INTEGER),
        0
    ) AS quantity_sold,
    coalesce(regexp_full_match(COLUMNS([
        'is_high_price_penalty', 'is_top_brand', 'is_verified', 'is_authentic', 'is_hero', 'imported',
        'shippable', 'is_from_official_store', 'is_express_delivery', 'is_nextday_delivery'
    ]), '(?i)true|1'), false),
    false AS is_normal_delivery,
    coalesce(COLUMNS([
        'sku', 'name', 'url_key', 'url_path', 'thumbnail_url', 'seller_name',
        'primary_category_path', 'primary_category_name', 'order_route', 'fastest_delivery_time'
    ]), 'unknown'),
    coalesce(origin, impression_origin, 'unknown') AS origin,
    coalesce(found_brand, 'unknown') AS brand_name,
    coalesce(freeship_campaign, 'none') AS freeship_campaign,
    read_time AS extracted_at,
    CASE found_brand
        WHEN found.brand_name THEN 'column'
        WHEN impression_brand THEN 'impression'
        WHEN badge_brand THEN 'badge'
        ELSE 'none'
    END AS brand_source,
    file_day
FROM found LEFT JOIN ${text_hashes} ON text = lower(found_brand)
