SELECT 'staged_product' AS test_name, file_day::TIMESTAMP AS scope_at, product_id, count(*) AS occurrences
FROM ${staged_rows}
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'stored_snapshot', extracted_at, product_id, count(*)
FROM stored_snapshots
GROUP BY ALL HAVING count(*) > 1
