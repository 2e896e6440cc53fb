WITH daily AS (
    SELECT full_date, sum(units)::BIGINT AS units, sum(revenue)::BIGINT AS revenue
    FROM ${dated_facts}
    GROUP BY full_date
)
SELECT
    d.full_date,
    p.full_date AS previous_date,
    d.units AS units_sold,
    d.revenue,
    d.units - p.units AS units_change,
    d.revenue - p.revenue AS revenue_change,
    units_change / nullif(p.units, 0) AS units_growth,
    revenue_change / nullif(p.revenue, 0) AS revenue_growth
FROM daily d ASOF LEFT JOIN daily p ON d.full_date > p.full_date
