SELECT
    product_id,
    revenue,
    row_number() OVER ranked AS revenue_rank,
    (sum(revenue) OVER ranked)::BIGINT AS cumulative_revenue,
    CASE
        WHEN (sum(revenue) OVER ranked - revenue) * 100 < sum(revenue) OVER () * 80 THEN 'A'
        WHEN (sum(revenue) OVER ranked - revenue) * 100 < sum(revenue) OVER () * 95 THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM (SELECT product_id, sum(revenue)::BIGINT AS revenue FROM ${sales_facts} GROUP BY product_id)
WINDOW ranked AS (ORDER BY revenue DESC, product_id)
