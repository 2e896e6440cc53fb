WITH seen AS (
    SELECT table_name, min(file_day) < ${run_day} AS earlier, max(file_day) = ${run_day} AS today
    FROM ${mart_keys}
    GROUP BY table_name, key
)
SELECT
    table_name,
    count(*) FILTER (earlier) AS keys_before,
    count(*) FILTER (today AND NOT earlier) AS keys_inserted,
    count(*) FILTER (today AND earlier) AS keys_matched,
    count(*) AS keys_after
FROM seen
GROUP BY table_name
