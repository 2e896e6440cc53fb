WITH pending AS (
    SELECT DISTINCT file_day FROM raw_products ORDER BY file_day DESC LIMIT 3
), staged AS (
    SELECT file_day, count(*) AS n, count(DISTINCT product_id) FILTER (file_day = first_day) AS fresh
    FROM (SELECT *, min(file_day) OVER (PARTITION BY product_id) AS first_day FROM ${staged_rows})
    GROUP BY file_day
), added AS (
    SELECT file_day, count(*) AS n, sum(units) AS units, sum(units * price) AS revenue
    FROM ${daily_loaded_facts}
    GROUP BY file_day
)
SELECT
    file_day,
    coalesce(staged.n, 0) AS staged_rows,
    coalesce(fresh, 0) AS new_products,
    coalesce(added.n, 0) AS fact_rows,
    coalesce(units, 0)::BIGINT AS units,
    coalesce(revenue, 0)::BIGINT AS revenue
FROM pending LEFT JOIN staged USING (file_day) LEFT JOIN added USING (file_day)
