SELECT
    product_id, extracted_at, p.name AS product_name, p.sku, p.origin, brand_id, b.brand_name,
    seller_id, s.seller_name, s.is_from_official_store, primary_category_path,
    c.primary_category_name, price, discount_rate, rating_average, review_count, quantity_sold,
    units AS estimated_sold_increment,
    revenue AS revenue_estimate
FROM ${sales_facts}
JOIN ${current_products} p USING (product_id)
JOIN ${current_brands} b USING (brand_id)
JOIN ${current_sellers} s USING (seller_id)
JOIN ${current_categories} c USING (primary_category_path)
