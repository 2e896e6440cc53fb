WITH products AS (
    SELECT
        category_level_1,
        sum(if(age >= 7, units, 0)) AS u0,
        sum(if(age < 7, units, 0)) AS u1,
        sum(if(age >= 7, revenue, 0)) AS r0,
        sum(if(age < 7, revenue, 0)) AS r1,
        CASE WHEN u0 > 0 AND u1 > 0 THEN r0 * (u1 - u0) // u0 END AS volume
    FROM (SELECT *, ${run_day} - full_date AS age FROM ${dated_facts})
    WHERE age BETWEEN 0 AND 13
    GROUP BY category_level_1, product_id
)
SELECT
    category_level_1,
    sum(r0)::BIGINT AS revenue_before,
    coalesce(sum(volume), 0)::BIGINT AS volume_effect,
    coalesce(sum(r1 - r0 - volume), 0)::BIGINT AS price_effect,
    sum(if(u0 = 0, r1, 0))::BIGINT AS started_effect,
    sum(if(u1 = 0, -r0, 0))::BIGINT AS stopped_effect,
    sum(r1)::BIGINT AS revenue_now
FROM products
GROUP BY category_level_1
