SELECT
    product_id, extracted_at, full_date,
    dayname(full_date) AS day_of_week,
    isodow(full_date) > 5 AS is_weekend,
    category_level_1, b.brand_name, s.seller_name, order_route, freeship_campaign,
    is_express_delivery, is_verified, price,
    units AS estimated_sold_increment,
    revenue AS revenue_estimate
FROM ${sales_facts}
JOIN ${current_brands} b USING (brand_id)
JOIN ${current_sellers} s USING (seller_id)
