SELECT
    row_number() OVER (ORDER BY sum(revenue) DESC, b.brand_name)::INTEGER AS sales_rank,
    b.brand_name,
    sum(units)::BIGINT AS units_sold,
    sum(revenue)::BIGINT AS estimated_revenue
FROM ${sales_facts} JOIN ${current_brands} b USING (brand_id)
GROUP BY b.brand_name
QUALIFY sales_rank <= 20
