WITH RECURSIVE names AS MATERIALIZED (
    SELECT DISTINCT brand_id, nullif(lower(brand_name), 'unknown') AS name
    FROM ${staged_rows}
    WHERE brand_id <> -1
), linked (brand_id, other_id) AS (
    SELECT brand_id, brand_id FROM names
    UNION
    SELECT linked.brand_id, b.brand_id
    FROM linked JOIN names a ON a.brand_id = other_id JOIN names b ON b.name = a.name
)
SELECT
    brand_id,
    coalesce(min(other_id) FILTER (other_id >= 0), min(other_id)) AS canonical_brand_id,
    count(*) AS group_size
FROM linked
GROUP BY brand_id
