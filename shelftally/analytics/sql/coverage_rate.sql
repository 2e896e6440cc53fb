SELECT *, observed_products / universe_products AS coverage_rate
FROM (
    SELECT
        full_date,
        observed_products,
        (SELECT count(DISTINCT product_id) FROM ${staged_rows}) AS universe_products
    FROM ${calendar_day_totals}
)
