WITH loaded AS (FROM ${daily_loaded_facts} WHERE file_day = ${run_day})
FROM ${fact_layout}
