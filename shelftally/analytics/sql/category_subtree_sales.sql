SELECT
    ancestor_id AS category_id,
    count(DISTINCT descendant_id) AS subtree_categories,
    count(DISTINCT product_id) AS products,
    coalesce(sum(units), 0)::BIGINT AS units_sold,
    coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM ${category_closure}
LEFT JOIN ${sales_facts} ON string_split(primary_category_path, '/')[-1] = descendant_id::VARCHAR
WHERE crawl_day = (SELECT max(crawl_day) FROM category_edges)
GROUP BY ancestor_id
