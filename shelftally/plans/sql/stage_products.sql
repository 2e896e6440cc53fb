SELECT * EXCLUDE (brand_source, file_day) FROM ${staged_rows} WHERE file_day = ${run_day}
