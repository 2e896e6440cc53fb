-- The trimmed feed with the three values that a row needs, each null if unreadable.
SELECT
    *,
    try_cast(regexp_extract(id, '^[+-]?\d+$') AS BIGINT) AS read_id,
    try_cast(regexp_extract(seller_id, '^[+-]?\d+$') AS INTEGER) AS read_seller,
    CASE
        WHEN extracted_at LIKE '0000%' THEN NULL
        WHEN regexp_full_match(extracted_at, '\d{8}') THEN try_strptime(extracted_at, '%Y%m%d')
        WHEN regexp_full_match(extracted_at, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?')
            THEN try_cast(extracted_at AS TIMESTAMP)
    END AS read_time
FROM ${trimmed_feed}
