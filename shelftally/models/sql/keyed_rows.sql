-- The caller's relation `staged` with its hashed keys and its place in the calendar.
WITH spelled AS (
    SELECT
        *,
        product_id || strftime(extracted_at, '%Y-%m-%d %H:%M:%S.%f') AS snapshot_text,
        concat(
            order_route, freeship_campaign, fastest_delivery_time,
            is_express_delivery, is_nextday_delivery, is_normal_delivery
        ) AS delivery_text
    FROM staged
), texts AS (
    SELECT unnest([snapshot_text, delivery_text, primary_category_path]) AS text FROM spelled
), hashes AS MATERIALIZED (
    FROM ${text_hashes}
)
SELECT
    spelled.* EXCLUDE (snapshot_text, delivery_text),
    s.hash AS snapshot_id,
    c.hash AS category_id,
    d.hash AS delivery_id,
    CASE WHEN year(extracted_at) BETWEEN 2020 AND 2030
        THEN strftime(extracted_at, '%Y%m%d')::INTEGER END AS date_id
FROM spelled
JOIN hashes s ON s.text = snapshot_text
JOIN hashes c ON c.text = primary_category_path
JOIN hashes d ON d.text = delivery_text
