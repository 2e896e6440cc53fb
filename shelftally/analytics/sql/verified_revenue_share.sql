SELECT
    is_verified,
    sum(units)::BIGINT AS units_sold,
    sum(revenue)::BIGINT AS estimated_revenue,
    sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS revenue_share
FROM ${sales_facts}
GROUP BY is_verified
