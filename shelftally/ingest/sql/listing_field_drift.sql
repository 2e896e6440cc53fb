WITH records AS MATERIALIZED (
    FROM ${kept_records}
), fields AS (
    SELECT
        crawl_day AS seen_on,
        field.key AS field_name,
        CASE
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN field.type = 'VARCHAR' THEN 'string'
            ELSE lower(field.type)
        END AS json_type
    FROM records, LATERAL json_each(record) field
    WHERE json_type(record) = 'OBJECT'
), timeline AS (
    SELECT *, unnest((SELECT list(DISTINCT crawl_day) FROM records)) AS crawl_day
    FROM (SELECT field_name, json_type, histogram(seen_on) AS per_day FROM fields GROUP BY ALL)
), counted AS (
    SELECT crawl_day, field_name, json_type, coalesce(per_day[crawl_day], 0)::BIGINT AS records
    FROM timeline
)
SELECT
    *,
    field_name <> 'file_day' AND field_name IN (SELECT column_name FROM (DESCRIBE raw_products))
        AS declared,
    CASE sign(records) - sign(lag(records) OVER (PARTITION BY field_name, json_type ORDER BY crawl_day))
        WHEN 1 THEN 'new'
        WHEN -1 THEN 'gone'
    END AS drift
FROM counted
