-- The caller's relation `loaded` in the columns of the fact table.
SELECT
    snapshot_id, product_id, seller_id, brand_id, category_id, date_id, delivery_id, price,
    original_price, discount, discount_rate, rating_average, review_count, quantity_sold,
    units::INTEGER AS estimated_sold_increment, is_high_price_penalty, is_top_brand, is_verified,
    is_authentic, is_hero, extracted_at
FROM loaded
