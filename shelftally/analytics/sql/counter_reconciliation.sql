SELECT
    product_id,
    count(*) AS observations,
    arg_min(quantity_sold, full_date)::BIGINT AS first_counter,
    arg_max(quantity_sold, full_date)::BIGINT AS last_counter,
    sum(units)::BIGINT AS booked_units,
    sum(greatest(quantity_sold::BIGINT - previous_counter, 0) - units)::BIGINT AS lost_units,
    sum(greatest(previous_counter::BIGINT - quantity_sold, 0))::BIGINT AS fallen_units
FROM ${dated_facts}
GROUP BY product_id
