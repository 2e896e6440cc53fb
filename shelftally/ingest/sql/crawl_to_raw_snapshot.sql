WITH fields AS (
    SELECT crawl_day, unnest(from_json(record, '{
        "id": "JSON", "sku": "JSON", "name": "JSON", "url_key": "JSON", "url_path": "JSON",
        "availability": "JSON", "seller_id": "JSON", "seller_name": "JSON", "price": "JSON",
        "original_price": "JSON", "badges_new": "JSON", "badges_v3": "JSON", "discount": "JSON",
        "discount_rate": "JSON", "rating_average": "JSON", "review_count": "JSON",
        "category_ids": "JSON", "primary_category_path": "JSON", "primary_category_name": "JSON",
        "thumbnail_url": "JSON", "thumbnail_width": "JSON", "thumbnail_height": "JSON",
        "productset_id": "JSON", "seller_product_id": "JSON", "seller_product_sku": "JSON",
        "master_product_sku": "JSON", "video_url": "JSON", "shippable": "JSON",
        "is_gift_available": "JSON", "fastest_delivery_time": "JSON", "order_route": "JSON",
        "is_express_delivery": "JSON", "is_nextday_delivery": "JSON", "is_from_official_store": "JSON",
        "is_authentic": "JSON", "is_verified": "JSON", "is_hero": "JSON", "freeship_campaign": "JSON",
        "impression_info": "JSON", "visible_impression_info": "JSON", "layout_type": "JSON",
        "is_high_price_penalty": "JSON", "is_top_brand": "JSON", "quantity_sold": "JSON",
        "brand_id": "JSON", "brand_name": "JSON", "origin": "JSON", "imported": "JSON"
    }'))
    FROM ${kept_records}
    WHERE survives
)
SELECT
    try_cast(regexp_extract(COLUMNS([
        'id', 'availability', 'seller_id', 'price', 'original_price', 'discount', 'discount_rate',
        'review_count', 'thumbnail_width', 'thumbnail_height', 'productset_id', 'seller_product_id',
        'is_authentic', 'is_verified', 'is_hero'
    ])::VARCHAR, '^-?\d+$') AS BIGINT),
    try_cast(regexp_extract(COLUMNS(['rating_average', 'brand_id'])::VARCHAR, '^-?\d.*') AS DOUBLE),
    try_cast(regexp_extract(COLUMNS([
        'shippable', 'is_gift_available', 'is_express_delivery', 'is_nextday_delivery',
        'is_from_official_store', 'is_high_price_penalty', 'is_top_brand'
    ])::VARCHAR, '^(true|false)$') AS BOOLEAN),
    json_extract_string(COLUMNS([
        'sku', 'name', 'url_key', 'url_path', 'seller_name', 'badges_new', 'badges_v3', 'category_ids',
        'primary_category_path', 'primary_category_name', 'thumbnail_url', 'seller_product_sku',
        'master_product_sku', 'video_url', 'fastest_delivery_time', 'order_route', 'freeship_campaign',
        'impression_info', 'visible_impression_info', 'layout_type', 'quantity_sold', 'brand_name',
        'origin', 'imported'
    ]), '$'),
    strftime(crawl_day, '%Y%m%d') AS extracted_at
FROM fields
