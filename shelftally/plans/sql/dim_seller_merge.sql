WITH batch AS (FROM ${current_sellers})
SELECT *, if(seller_id IN (SELECT seller_id FROM stored_sellers), 'updated', 'inserted') AS merge_action
FROM batch
UNION ALL BY NAME
SELECT * EXCLUDE (updated_at), 'kept' AS merge_action
FROM stored_sellers ANTI JOIN batch USING (seller_id)
