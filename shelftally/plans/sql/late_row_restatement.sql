SELECT
    product_id,
    restated.full_date,
    restated.file_day,
    loaded.units AS loaded_increment,
    restated.units AS restated_increment,
    (restated.units - loaded.units) * restated.price AS revenue_change
FROM ${dated_facts} restated JOIN ${daily_loaded_facts} loaded USING (product_id, extracted_at)
WHERE restated.units <> loaded.units
