WITH feed AS (FROM raw_products_text)
SELECT * EXCLUDE (brand_source, file_day) FROM ${staged_feed}
