WITH keyed AS MATERIALIZED (
    FROM ${keyed_staged_rows}
), uses (key_name, key_value, meaning) AS (
    SELECT 'brand_id', brand_id, [lower(brand_name)] FROM keyed WHERE brand_id < -1
    UNION ALL
    SELECT 'delivery_id', delivery_id, [
        order_route, freeship_campaign, fastest_delivery_time,
        concat(is_express_delivery, is_nextday_delivery, is_normal_delivery)
    ] FROM keyed
    UNION ALL
    SELECT 'category_id', category_id, [primary_category_path] FROM keyed
    UNION ALL
    SELECT 'snapshot_id', snapshot_id, [product_id::VARCHAR, extracted_at::VARCHAR] FROM keyed
)
SELECT key_name, key_value, count(DISTINCT meaning) AS meanings, count(*) AS staged_rows
FROM uses
GROUP BY ALL
HAVING count(DISTINCT meaning) > 1
