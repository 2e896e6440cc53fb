-- The rows of the forecast without the prediction.
WITH clean AS MATERIALIZED (
    FROM ${clean_facts}
), known AS (
    SELECT product_id, arg_max(units, full_date) AS last_units
    FROM clean
    WHERE full_date <= ${run_day} - 7
    GROUP BY product_id
)
SELECT product_id, full_date, units AS actual_units, coalesce(last_units, 0) AS naive_units
FROM clean LEFT JOIN known USING (product_id)
WHERE full_date > ${run_day} - 7
