WITH staged AS (FROM ${sales_facts}), loaded AS (FROM ${keyed_rows})
FROM ${fact_layout}
