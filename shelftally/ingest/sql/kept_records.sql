-- Every record of the kept pages, and whether it is its product's first of the day.
WITH records AS (
    SELECT
        crawl_day, category_id, page,
        unnest(range(1, records + 1))::INTEGER AS page_position,
        unnest(json_extract(data, '$[*]')) AS record
    FROM ${audited_pages}
    WHERE kept
), identified AS (
    SELECT *, try_cast(regexp_extract((record -> 'id')::VARCHAR, '^-?\d+$') AS BIGINT) AS id FROM records
)
SELECT *, 1 = row_number() OVER (
    PARTITION BY crawl_day, id ORDER BY category_id, page, page_position
) AS survives
FROM identified
