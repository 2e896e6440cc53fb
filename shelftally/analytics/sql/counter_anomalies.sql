WITH facts AS MATERIALIZED (FROM ${dated_facts})
SELECT
    f.product_id,
    f.full_date,
    CASE
        WHEN f.previous_counter > 0 AND f.quantity_sold = 0 THEN 'vanished'
        WHEN f.quantity_sold < f.previous_counter THEN 'fell'
        WHEN f.previous_counter = 0 AND f.quantity_sold > 0 AND known.quantity_sold > 0 THEN 'rebound'
    END AS anomaly,
    f.previous_counter,
    f.quantity_sold,
    f.units::BIGINT AS booked_units,
    if(anomaly = 'rebound', greatest(f.units - greatest(f.quantity_sold - known.quantity_sold, 0), 0), 0)
        ::BIGINT AS overstated_units,
    overstated_units * f.price AS overstated_revenue
FROM facts f
ASOF LEFT JOIN (FROM facts WHERE quantity_sold > 0) known
    ON f.product_id = known.product_id AND f.full_date > known.full_date
WHERE anomaly IS NOT NULL
