-- Each page's last attempt with its outcome, its data and whether it is kept.
WITH attempts AS (
    SELECT
        *,
        CASE WHEN json_valid(body) THEN body::JSON END AS document,
        count(DISTINCT response_id) OVER (PARTITION BY crawl_day, category_id, page) AS attempts
    FROM page_responses
    QUALIFY row_number() OVER (PARTITION BY crawl_day, category_id, page ORDER BY response_id DESC) = 1
), pages AS (
    SELECT
        *,
        document -> 'data' AS data,
        CASE
            WHEN status IS NULL THEN 'timeout'
            WHEN status <> 200 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(data) NOT IN ('ARRAY', 'NULL') THEN 'malformed'
            WHEN json_array_length(data) > 0 THEN 'ok'
            ELSE 'empty'
        END AS outcome
    FROM attempts
)
SELECT
    crawl_day, category_id, page, attempts, status, outcome,
    if(outcome = 'ok', json_array_length(data), 0)::INTEGER AS records,
    reason IS NOT NULL AS is_leaf,
    is_leaf AND page BETWEEN 1 AND 50 AND page = count(*) FILTER (outcome = 'ok' AND page >= 1)
        OVER (PARTITION BY crawl_day, category_id ORDER BY page) AS kept,
    data
FROM pages LEFT JOIN ${leaf_categories} USING (crawl_day, category_id)
