WITH days AS (
    SELECT DISTINCT product_id, extracted_at::DATE AS day, name, seller_id, brand_id, primary_category_path
    FROM ${staged_rows}
    WHERE year(extracted_at) BETWEEN 2020 AND 2030
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day) - row_number() OVER (
        PARTITION BY product_id, name, seller_id, brand_id, primary_category_path ORDER BY day
    ) AS run
    FROM days
)
SELECT
    product_id,
    (row_number() OVER in_order)::INTEGER AS version_number,
    name, seller_id, brand_id, primary_category_path,
    min(day) AS valid_from,
    lead(min(day)) OVER in_order AS valid_to,
    count(*) AS observations
FROM runs
GROUP BY product_id, name, seller_id, brand_id, primary_category_path, run
WINDOW in_order AS (PARTITION BY product_id ORDER BY min(day))
