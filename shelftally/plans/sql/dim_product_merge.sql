WITH batch AS (SELECT * EXCLUDE (file_day) FROM ${current_products})
SELECT
    *,
    if(product_id IN (SELECT product_id FROM stored_products), 'updated', 'inserted') AS merge_action
FROM batch
UNION ALL BY NAME
SELECT * EXCLUDE (updated_at), 'kept' AS merge_action
FROM stored_products ANTI JOIN batch USING (product_id)
