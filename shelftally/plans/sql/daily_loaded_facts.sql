-- Every snapshot with the units that it gets when its own file is loaded.
WITH snapshots AS MATERIALIZED (SELECT DISTINCT * FROM ${keyed_staged_rows} WHERE price > 0)
SELECT s.*, greatest(s.quantity_sold - (
    SELECT arg_max(h.quantity_sold, h.date_id)
    FROM snapshots h
    WHERE h.product_id = s.product_id
        AND h.file_day < s.file_day
        AND h.date_id < s.date_id
        AND h.extracted_at >= s.file_day - 30
), 0) AS units
FROM snapshots s
