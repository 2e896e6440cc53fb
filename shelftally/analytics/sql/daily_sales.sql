SELECT full_date, sum(units)::BIGINT AS daily_units_sold, sum(revenue)::BIGINT AS estimated_daily_revenue
FROM ${sales_facts}
GROUP BY full_date
ORDER BY full_date NULLS LAST
