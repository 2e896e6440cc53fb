SELECT * EXCLUDE (data) FROM ${audited_pages}
