WITH products AS (
    SELECT
        product_id,
        arg_max(category_level_1, full_date) AS category_level_1,
        sum(if(age < 7, units, 0))::BIGINT AS units_this_week,
        sum(if(age BETWEEN 7 AND 13, units, 0))::BIGINT AS units_last_week,
        units_this_week - units_last_week AS units_gain
    FROM (SELECT *, ${run_day} - full_date AS age FROM ${dated_facts})
    WHERE age >= 0
    GROUP BY product_id
)
SELECT
    *,
    row_number() OVER (PARTITION BY category_level_1 ORDER BY units_gain DESC, product_id)::INTEGER
        AS trend_rank
FROM products
WHERE units_gain > 0
QUALIFY trend_rank <= 20
