-- Products and revenue for every day from the first fact's to the last one's.
WITH facts AS MATERIALIZED (
    FROM ${dated_facts}
), days AS (
    SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM facts
)
SELECT full_date, count(product_id) AS observed_products, coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM days LEFT JOIN facts USING (full_date)
GROUP BY full_date
