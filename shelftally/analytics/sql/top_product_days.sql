WITH pairs AS (
    SELECT full_date, product_id, sum(units)::BIGINT AS units, sum(revenue)::BIGINT AS revenue
    FROM ${sales_facts}
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY units DESC, full_date NULLS LAST, product_id)::INTEGER AS sales_rank,
    full_date, product_id,
    name AS product_name,
    units AS daily_units_sold,
    revenue AS estimated_revenue
FROM pairs JOIN ${current_products} USING (product_id)
QUALIFY sales_rank <= 20
