SELECT extracted_at::DATE AS full_date, count(*) AS observed_products
FROM ${sales_facts}
GROUP BY extracted_at::DATE
ORDER BY extracted_at::DATE
