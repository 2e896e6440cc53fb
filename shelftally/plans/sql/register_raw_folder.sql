SELECT
    file_day,
    count(*) AS row_count,
    count(DISTINCT id) AS products,
    count(*) - count(id) AS null_ids,
    count(*) FILTER (extracted_at <> strftime(file_day, '%Y%m%d')) AS other_day_rows,
    coalesce(sum(price), 0)::BIGINT AS price_sum,
    file_day = ${run_day} AS is_run_day
FROM raw_products
GROUP BY file_day
