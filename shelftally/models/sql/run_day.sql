-- The day of the newest file.
SELECT max(file_day) FROM raw_products
