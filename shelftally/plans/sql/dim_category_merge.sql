WITH paths AS (FROM ${current_categories}), texts AS (SELECT primary_category_path AS text FROM paths)
SELECT
    hash AS category_id,
    primary_category_name,
    primary_category_path,
    string_split(text, '/')[1] AS category_level_1,
    string_split(text, '/')[2] AS category_level_2,
    string_split(text, '/')[3] AS category_level_3,
    string_split(text, '/')[4] AS category_level_4
FROM paths JOIN ${text_hashes} ON text = primary_category_path
