-- The products that were missing two weeks before the run day, and whether they came back.
SELECT
    product_id,
    (min(age) FILTER (age >= 0))::INTEGER AS days_missing,
    bool_or(age BETWEEN -14 AND -1) AS returned
FROM (SELECT product_id, ${run_day} - 14 - full_date AS age FROM ${dated_facts})
GROUP BY product_id
HAVING days_missing BETWEEN 1 AND 30
