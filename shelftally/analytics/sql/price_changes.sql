SELECT
    product_id,
    full_date AS change_date,
    lag(price) OVER by_date AS old_price,
    price AS new_price,
    (price - lag(price) OVER by_date) / lag(price) OVER by_date AS change_rate,
    coalesce(sum(units) OVER (
        by_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0)::BIGINT AS units_before,
    (sum(units) OVER (by_date RANGE BETWEEN CURRENT ROW AND INTERVAL 6 DAYS FOLLOWING))::BIGINT
        AS units_after
FROM ${dated_facts}
WINDOW by_date AS (PARTITION BY product_id ORDER BY full_date)
QUALIFY old_price <> new_price
