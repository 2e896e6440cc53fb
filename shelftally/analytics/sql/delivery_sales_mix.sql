SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY is_weekend), 0) AS revenue_share
FROM (
    SELECT
        isodow(full_date) > 5 AS is_weekend,
        order_route, freeship_campaign, is_express_delivery, is_nextday_delivery,
        count(*) AS product_days,
        sum(units)::BIGINT AS units_sold,
        sum(revenue)::BIGINT AS revenue
    FROM ${dated_facts}
    GROUP BY ALL
)
