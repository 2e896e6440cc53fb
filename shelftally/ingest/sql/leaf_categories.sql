WITH RECURSIVE reached (crawl_day, id, depth) USING KEY (crawl_day, id) AS (
    SELECT unnest((SELECT list(DISTINCT crawl_day) FROM page_responses)), root_id, 0 FROM crawl_roots
    UNION ALL
    SELECT DISTINCT e.crawl_day, e.id, r.depth + 1
    FROM reached r
    JOIN category_edges e ON e.crawl_day = r.crawl_day AND e.parent_id = r.id AND e.id <> 0
    ANTI JOIN failed_categories f ON f.crawl_day = r.crawl_day AND f.id = r.id
    ANTI JOIN recurring.reached seen ON seen.crawl_day = e.crawl_day AND seen.id = e.id
)
SELECT
    crawl_day,
    id AS category_id,
    depth,
    CASE
        WHEN EXISTS (FROM failed_categories f WHERE f.crawl_day = r.crawl_day AND f.id = r.id)
            THEN 'failed'
        WHEN NOT EXISTS (FROM category_edges e WHERE e.crawl_day = r.crawl_day AND e.parent_id = r.id)
            THEN 'childless'
    END AS reason
FROM reached r
WHERE reason IS NOT NULL
