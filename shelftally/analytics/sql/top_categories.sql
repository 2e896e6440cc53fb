WITH levels AS (
    SELECT
        units, revenue,
        unnest([1, 2, 3, 4]) AS category_level,
        unnest(string_split(primary_category_path, '/')[1:4]) AS category
    FROM ${sales_facts}
)
SELECT
    category_level,
    row_number() OVER (PARTITION BY category_level ORDER BY sum(revenue) DESC, category)::INTEGER
        AS sales_rank,
    category,
    sum(units)::BIGINT AS units_sold,
    sum(revenue)::BIGINT AS estimated_revenue
FROM levels
WHERE category IS NOT NULL
GROUP BY category_level, category
QUALIFY sales_rank <= 20
