SELECT DISTINCT product_id, extracted_at, brand_id, brand_name, brand_source, origin
FROM ${staged_rows}
