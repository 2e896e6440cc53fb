SELECT
    full_date,
    sum(units)::BIGINT AS booked_units,
    sum(revenue)::BIGINT AS booked_revenue,
    count(*) FILTER (overstated_units > 0) AS corrected_facts,
    sum(units - coalesce(overstated_units, 0))::BIGINT AS corrected_units,
    sum(revenue - coalesce(overstated_revenue, 0))::BIGINT AS corrected_revenue
FROM ${dated_facts} LEFT JOIN ${counter_anomalies} USING (product_id, full_date)
GROUP BY full_date
