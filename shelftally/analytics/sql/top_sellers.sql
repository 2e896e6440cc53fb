SELECT
    row_number() OVER (ORDER BY sum(revenue) DESC, seller_id)::INTEGER AS sales_rank,
    seller_id,
    s.seller_name,
    sum(units)::BIGINT AS units_sold,
    sum(revenue)::BIGINT AS estimated_revenue
FROM ${sales_facts} JOIN ${current_sellers} s USING (seller_id)
GROUP BY seller_id, s.seller_name
QUALIFY sales_rank <= 20
