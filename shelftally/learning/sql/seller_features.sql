-- What sellers are segmented by.
SELECT
    seller_id,
    ln(1 + count(DISTINCT product_id)) AS log_products,
    ln(1 + sum(revenue)) AS log_revenue,
    avg(ln(price)) AS mean_log_price,
    avg(discount_rate) AS mean_discount_rate
FROM ${sales_facts}
GROUP BY seller_id
