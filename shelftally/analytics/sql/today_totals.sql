SELECT
    ${run_day} AS full_date,
    coalesce(sum(units), 0)::BIGINT AS units_sold,
    coalesce(sum(revenue), 0)::BIGINT AS estimated_revenue
FROM ${dated_facts} f
WHERE f.full_date = ${run_day}
