SELECT
    product_id,
    full_date,
    (sum(units) OVER last_7)::BIGINT AS units_7d,
    (sum(units) OVER last_30)::BIGINT AS units_30d,
    (sum(revenue) OVER last_30)::BIGINT AS revenue_30d,
    count(*) OVER last_30 AS observed_days_30d,
    sum(revenue) OVER last_30 / nullif(sum(units) OVER last_30, 0) AS weighted_price_30d
FROM ${dated_facts}
WINDOW
    last_7 AS (PARTITION BY product_id ORDER BY full_date RANGE INTERVAL 6 DAYS PRECEDING),
    last_30 AS (PARTITION BY product_id ORDER BY full_date RANGE INTERVAL 29 DAYS PRECEDING)
