-- Each path's newest name.
SELECT DISTINCT ON (primary_category_path) primary_category_path, primary_category_name
FROM ${staged_rows}
ORDER BY file_day DESC, extracted_at DESC, primary_category_name
