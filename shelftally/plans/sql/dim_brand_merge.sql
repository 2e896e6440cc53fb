WITH batch AS (FROM ${current_brands})
SELECT *, if(brand_id IN (SELECT brand_id FROM stored_brands), 'updated', 'inserted') AS merge_action
FROM batch
UNION ALL BY NAME
SELECT * EXCLUDE (updated_at), 'kept' AS merge_action
FROM stored_brands ANTI JOIN batch USING (brand_id)
