SELECT
    product_id,
    previous_date AS last_seen_date,
    full_date AS return_date,
    (full_date - previous_date - 1)::INTEGER AS missed_days,
    quantity_sold::BIGINT - previous_counter AS counter_change,
    units::BIGINT AS booked_units,
    full_date - previous_date > 30 AS beyond_lookback
FROM ${dated_facts}
WHERE full_date - previous_date >= 2
