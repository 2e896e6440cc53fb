WITH facts AS MATERIALIZED (
    FROM ${dated_facts}
), grid AS (
    SELECT product_id, unnest(generate_series(
        min(full_date), (SELECT max(full_date) FROM facts), INTERVAL 1 DAY
    ))::DATE AS day
    FROM facts
    GROUP BY product_id
)
SELECT
    grid.product_id,
    day AS full_date,
    day = f.full_date AS is_observed,
    f.full_date AS last_seen_date,
    (day - f.full_date)::INTEGER AS days_since_last_seen,
    price,
    quantity_sold,
    CASE WHEN is_observed AND previous_date = day - 1 THEN units END AS daily_units
FROM grid ASOF JOIN facts f ON grid.product_id = f.product_id AND day >= f.full_date
