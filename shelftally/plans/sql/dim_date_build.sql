WITH days AS (
    SELECT DATE '2020-01-01' + range::INTEGER AS full_date FROM range(4018)
), counts AS (
    SELECT extracted_at::DATE AS full_date, count(*) AS n FROM ${staged_rows} GROUP BY ALL
)
SELECT
    strftime(full_date, '%Y%m%d')::INTEGER AS date_id,
    full_date,
    unnest(date_part(['year', 'month', 'day', 'quarter'], full_date)
        ::STRUCT(year INTEGER, month INTEGER, day INTEGER, quarter INTEGER)),
    dayname(full_date) AS day_of_week,
    monthname(full_date) AS month_name,
    isodow(full_date) > 5 AS is_weekend,
    coalesce(n, 0) AS staged_rows
FROM days LEFT JOIN counts USING (full_date)
