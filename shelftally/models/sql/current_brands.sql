-- Each brand's newest name.
SELECT DISTINCT ON (brand_id) brand_id, brand_name
FROM ${staged_rows}
ORDER BY file_day DESC, extracted_at DESC, brand_name
