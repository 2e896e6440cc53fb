-- The caller's relation `feed` with every value as trimmed text, and the untouched row as `raw`.
SELECT
    feed AS raw,
    file_day,
    nullif(regexp_replace(regexp_replace(
        COLUMNS(* EXCLUDE (file_day))::VARCHAR,
        '^[\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]+', ''),
        '[\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]+$', ''
    ), '')
FROM feed
