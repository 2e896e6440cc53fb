WITH days AS (
    SELECT crawl_day, lag(crawl_day) OVER (ORDER BY crawl_day) AS day_before
    FROM (SELECT DISTINCT crawl_day FROM category_edges)
    QUALIFY day_before IS NOT NULL
), parents AS (
    SELECT crawl_day AS seen_on, id AS category_id, string_agg(parent_id, ',' ORDER BY parent_id) AS ids
    FROM (SELECT DISTINCT * FROM category_edges WHERE id <> 0)
    GROUP BY ALL
)
SELECT
    crawl_day,
    category_id,
    CASE WHEN was.ids IS NULL THEN 'added' WHEN now.ids IS NULL THEN 'removed' ELSE 'moved' END
        AS change_kind,
    was.ids AS old_parents,
    now.ids AS new_parents
FROM (FROM days JOIN parents ON seen_on = day_before) was
FULL JOIN (FROM days JOIN parents ON seen_on = crawl_day) now USING (crawl_day, category_id)
WHERE was.ids IS DISTINCT FROM now.ids
