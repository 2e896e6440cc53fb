SELECT
    *,
    coalesce(observed_products::HUGEINT * 100 < baseline_products::HUGEINT * 80, false) AS low_coverage,
    coalesce(revenue::HUGEINT * 100 < baseline_revenue::HUGEINT * 60, false) AS revenue_drop
FROM (
    SELECT
        *,
        CASE WHEN count(*) OVER week = 7 THEN quantile_disc(observed_products, 0.5) OVER week END
            AS baseline_products,
        CASE WHEN count(*) OVER week = 7 THEN quantile_disc(revenue, 0.5) OVER week END
            AS baseline_revenue
    FROM ${calendar_day_totals}
    WINDOW week AS (ORDER BY full_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
