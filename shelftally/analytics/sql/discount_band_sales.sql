SELECT
    category_level_1,
    (floor(discount_rate / 10) * 10)::BIGINT AS band_start,
    count(*) AS product_days,
    count(DISTINCT product_id) AS products,
    sum(units)::BIGINT AS units_sold,
    sum(revenue)::BIGINT AS revenue,
    sum(units * discount)::BIGINT AS discount_given
FROM ${sales_facts}
GROUP BY ALL
