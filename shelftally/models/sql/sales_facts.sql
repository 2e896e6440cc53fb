-- One row per priced snapshot, with all staged columns, its predecessor, units and revenue.
WITH snapshots AS (
    SELECT DISTINCT
        *,
        CASE WHEN year(extracted_at) BETWEEN 2020 AND 2030 THEN extracted_at::DATE END AS full_date,
        split_part(primary_category_path, '/', 1) AS category_level_1
    FROM ${staged_rows}
    WHERE price > 0
)
SELECT
    s.*,
    p.full_date AS previous_date,
    p.quantity_sold AS previous_counter,
    CASE WHEN s.full_date - p.full_date <= 30
        THEN greatest(s.quantity_sold - p.quantity_sold, 0) ELSE 0 END AS units,
    units * s.price AS revenue
FROM snapshots s
ASOF LEFT JOIN snapshots p ON s.product_id = p.product_id AND s.full_date > p.full_date
