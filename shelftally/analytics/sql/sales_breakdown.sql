SELECT
    full_date, category_level_1, brand_name, seller_name,
    sum(estimated_sold_increment)::BIGINT AS daily_units_sold,
    sum(revenue_estimate)::BIGINT AS estimated_daily_revenue
FROM ${daily_sales_dataset}
GROUP BY ALL
