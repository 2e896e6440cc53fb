SELECT
    month_start, category_level_1, seller_id, is_verified,
    sum(units)::BIGINT AS units_sold,
    sum(revenue)::BIGINT AS revenue,
    count(DISTINCT product_id) FILTER (units > 0) AS active_products
FROM (SELECT *, date_trunc('month', full_date)::DATE AS month_start FROM ${dated_facts})
GROUP BY CUBE (month_start, category_level_1, seller_id, is_verified)
HAVING count(*) > 0
