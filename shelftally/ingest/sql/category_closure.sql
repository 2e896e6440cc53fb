WITH RECURSIVE pairs (crawl_day, ancestor_id, descendant_id, distance)
USING KEY (crawl_day, ancestor_id, descendant_id) AS (
    SELECT DISTINCT crawl_day, node, node, 0
    FROM (SELECT crawl_day, unnest([parent_id, id]) AS node FROM category_edges WHERE id <> 0)
    UNION ALL
    SELECT DISTINCT p.crawl_day, p.ancestor_id, e.id, p.distance + 1
    FROM pairs p
    JOIN category_edges e ON e.crawl_day = p.crawl_day AND e.parent_id = p.descendant_id AND e.id <> 0
    ANTI JOIN recurring.pairs seen
        ON seen.crawl_day = p.crawl_day AND seen.ancestor_id = p.ancestor_id AND seen.descendant_id = e.id
)
FROM pairs
