WITH loaded AS (
    SELECT *, greatest(quantity_sold - lag(quantity_sold) OVER in_order, 0) AS units
    FROM ${keyed_staged_rows}
    WHERE price > 0
    WINDOW in_order AS (PARTITION BY product_id ORDER BY date_id NULLS LAST, extracted_at)
)
FROM ${fact_layout}
