SELECT
    full_date, primary_category_path,
    sum(units)::BIGINT AS units_sold,
    sum(revenue) / nullif(sum(units), 0) AS weighted_price,
    (sum(revenue) // nullif(sum(units), 0))::BIGINT AS weighted_price_whole
FROM ${dated_facts}
GROUP BY ALL
