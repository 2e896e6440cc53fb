WITH days AS (
    SELECT
        full_date,
        list(product_id) AS seen,
        coalesce(lag(list(product_id)) OVER (ORDER BY full_date), []) AS seen_before,
        count(*) FILTER (previous_date IS NULL) AS new_products
    FROM ${dated_facts}
    GROUP BY full_date
)
SELECT
    full_date,
    len(seen) AS observed_products,
    new_products,
    len(list_intersect(seen, seen_before)) AS continuing_products,
    observed_products - new_products - continuing_products AS returned_products,
    len(seen_before) - continuing_products AS missing_products
FROM days
