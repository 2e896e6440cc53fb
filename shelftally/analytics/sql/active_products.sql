SELECT DISTINCT
    full_date,
    count(DISTINCT product_id) FILTER (units > 0) OVER (PARTITION BY full_date) AS active_products,
    count(DISTINCT product_id) FILTER (units > 0) OVER (ORDER BY full_date) AS active_to_date
FROM ${dated_facts}
