WITH snapshots AS MATERIALIZED (
    SELECT crawl_day, id AS product_id, category_id FROM ${kept_records} WHERE survives AND id IS NOT NULL
), expected AS (
    SELECT * REPLACE (
        (SELECT min(r.crawl_day) FROM page_responses r WHERE r.crawl_day > s.crawl_day) AS crawl_day
    )
    FROM snapshots s
), fetched AS (
    SELECT crawl_day AS fetched_on, unnest(json_extract(data, '$[*].id'))::VARCHAR AS id
    FROM ${audited_pages}
    WHERE outcome = 'ok'
)
SELECT
    crawl_day, product_id, category_id,
    CASE
        WHEN EXISTS (FROM fetched WHERE fetched_on = crawl_day AND id = product_id::VARCHAR)
            THEN 'discarded'
        ELSE coalesce(replace(stop_reason, 'empty', 'not_in_listing'), 'not_a_leaf')
    END AS cause,
    CASE
        WHEN EXISTS (FROM fetched WHERE fetched_on > crawl_day AND id = product_id::VARCHAR)
            THEN 'returned'
        WHEN crawl_day = (SELECT max(crawl_day) FROM page_responses) THEN 'unknown'
        ELSE 'still_absent'
    END AS afterwards
FROM expected
ANTI JOIN snapshots USING (crawl_day, product_id)
LEFT JOIN ${ingest_category_stats} USING (crawl_day, category_id)
WHERE crawl_day IS NOT NULL
