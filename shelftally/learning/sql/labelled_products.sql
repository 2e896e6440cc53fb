-- Each product's known top-level category and its split.
SELECT DISTINCT ON (product_id)
    product_id,
    string_split(nullif(primary_category_path, 'unknown'), '/')[1] AS known_category,
    CASE WHEN known_category IS NULL THEN 'unlabelled' WHEN product_id % 5 = 0 THEN 'test' ELSE 'train' END
        AS split_name
FROM ${staged_rows}
ORDER BY file_day DESC, extracted_at DESC
