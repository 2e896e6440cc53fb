-- Each seller's newest name and flag.
SELECT DISTINCT ON (seller_id) seller_id, seller_name, is_from_official_store
FROM ${staged_rows}
ORDER BY file_day DESC, extracted_at DESC, seller_name, is_from_official_store
