WITH listed AS (
    SELECT *, count(DISTINCT category_id) OVER (PARTITION BY crawl_day, id) AS places
    FROM ${leaf_categories} LEFT JOIN ${kept_records} USING (crawl_day, category_id)
)
SELECT
    crawl_day,
    count(DISTINCT category_id) AS leaves,
    count(DISTINCT category_id) FILTER (reason = 'failed') AS failed_lookups,
    count(DISTINCT category_id) FILTER (page IS NULL) AS empty_leaves,
    count(page) AS records_before,
    count(*) FILTER (survives) AS records_after,
    count(DISTINCT id) FILTER (places > 1) AS cross_listed
FROM (SELECT DISTINCT crawl_day FROM page_responses) LEFT JOIN listed USING (crawl_day)
GROUP BY crawl_day
