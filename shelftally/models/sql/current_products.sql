-- Each product's newest staged row.
SELECT DISTINCT ON (product_id)
    product_id, sku, name, url_key, url_path, thumbnail_url, imported, origin, shippable, file_day
FROM ${staged_rows}
ORDER BY file_day DESC, extracted_at DESC
