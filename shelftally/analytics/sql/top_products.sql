SELECT
    row_number() OVER (ORDER BY sum(units) DESC, product_id)::INTEGER AS sales_rank,
    product_id,
    p.name AS product_name,
    sum(units)::BIGINT AS units_sold,
    sum(revenue)::BIGINT AS estimated_revenue,
    sum(revenue) / nullif(sum(units), 0) AS weighted_price
FROM ${sales_facts} JOIN ${current_products} p USING (product_id)
GROUP BY product_id, p.name
QUALIFY sales_rank <= 20
