-- Units are dealt out one by one, starting on the fact's own date and going back.
SELECT
    booked_on - (unit % gap)::INTEGER AS full_date,
    seller_id,
    count(*) AS units_sold,
    sum(price)::BIGINT AS revenue
FROM (
    SELECT
        full_date AS booked_on, full_date - previous_date AS gap, seller_id, price,
        unnest(range(units)) AS unit
    FROM ${dated_facts}
)
GROUP BY ALL
