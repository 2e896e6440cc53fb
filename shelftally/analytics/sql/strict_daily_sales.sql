SELECT
    full_date,
    count(*) FILTER (previous_date = full_date - 1) AS strict_products,
    sum(if(previous_date = full_date - 1, units, 0))::BIGINT AS strict_units,
    sum(if(previous_date = full_date - 1, revenue, 0))::BIGINT AS strict_revenue,
    sum(if(previous_date = full_date - 1, 0, units))::BIGINT AS carried_units,
    sum(if(previous_date = full_date - 1, 0, revenue))::BIGINT AS carried_revenue
FROM ${dated_facts}
GROUP BY full_date
