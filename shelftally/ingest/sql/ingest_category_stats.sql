WITH yields AS (
    SELECT
        crawl_day,
        category_id,
        count(DISTINCT page) AS pages,
        count(page) AS records,
        count(DISTINCT id) AS products,
        count(*) FILTER (survives) AS surviving_records
    FROM ${leaf_categories} LEFT JOIN ${kept_records} USING (crawl_day, category_id)
    GROUP BY ALL
)
SELECT y.*, if(pages = 50, 'page_limit', coalesce(outcome, 'missing')) AS stop_reason
FROM yields y
LEFT JOIN ${audited_pages} a
    ON a.crawl_day = y.crawl_day AND a.category_id = y.category_id AND a.page = y.pages + 1
