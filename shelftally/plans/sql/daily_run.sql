WITH feed AS (
    SELECT *, strptime(extracted_at, '%Y%m%d')::DATE AS file_day FROM ${crawl_to_raw_snapshot}
), everything AS MATERIALIZED (
    SELECT *, true AS crawled FROM ${staged_feed}
    UNION ALL BY NAME
    SELECT DISTINCT *, false AS crawled FROM ${staged_rows}
), named AS (
    SELECT * REPLACE (
        first(name) OVER (
            PARTITION BY product_id ORDER BY crawled DESC, file_day DESC, extracted_at DESC
        ) AS name,
        first(seller_name) OVER (
            PARTITION BY seller_id ORDER BY crawled DESC, file_day DESC, extracted_at DESC, seller_name
        ) AS seller_name,
        first(brand_name) OVER (
            PARTITION BY brand_id ORDER BY crawled DESC, file_day DESC, extracted_at DESC, brand_name
        ) AS brand_name
    ), extracted_at::DATE AS full_date
    FROM everything
), facts AS (
    FROM named WHERE price > 0 AND (crawled OR full_date NOT IN (SELECT file_day FROM feed))
)
SELECT
    f.full_date, f.product_id, f.seller_id, f.brand_id, f.name AS product_name, f.seller_name,
    f.brand_name, f.primary_category_path, f.price, f.quantity_sold,
    CASE WHEN f.full_date - p.full_date <= 30
        THEN greatest(f.quantity_sold - p.quantity_sold, 0) ELSE 0 END AS estimated_sold_increment
FROM facts f
ASOF LEFT JOIN facts p ON f.product_id = p.product_id AND f.full_date > p.full_date
WHERE f.crawled
