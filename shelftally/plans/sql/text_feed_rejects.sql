WITH feed AS (
    FROM raw_products_text
), judged AS (
    SELECT
        raw,
        CASE
            WHEN read_id IS NULL THEN {'name': 'id', 'text': id}
            WHEN read_seller IS NULL THEN {'name': 'seller_id', 'text': seller_id}
            WHEN read_time IS NULL THEN {'name': 'extracted_at', 'text': extracted_at}
        END AS fault
    FROM ${keyed_feed}
)
SELECT
    raw.file_day, raw.id, raw.seller_id, raw.extracted_at,
    fault.name AS failed_column,
    CASE
        WHEN fault.text IS NULL THEN 'missing'
        WHEN fault.name <> 'extracted_at' AND regexp_full_match(fault.text, '[+-]?\d+')
            THEN 'out_of_range'
        ELSE 'malformed'
    END AS reason
FROM judged
WHERE fault IS NOT NULL
