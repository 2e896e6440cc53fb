SELECT
    product_id, extracted_at::DATE AS snapshot_date, feed, extracted_at, seller_id, price, quantity_sold,
    count(*) OVER (PARTITION BY product_id, extracted_at::DATE) AS candidates
FROM (
    SELECT *, 'typed' AS feed FROM ${staged_rows}
    UNION ALL BY NAME
    SELECT *, 'text' AS feed FROM ${stage_text_feed}
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id, extracted_at::DATE
    ORDER BY feed = 'text', extracted_at DESC, quantity_sold DESC, price DESC, seller_id DESC
)
