WITH centred AS (
    SELECT
        category_level_1,
        product_id,
        CASE WHEN min(price) OVER product < max(price) OVER product
            THEN ln(price) - avg(ln(price)) OVER product END AS x,
        ln(1 + units) - avg(ln(1 + units)) OVER product AS y
    FROM ${clean_facts}
    WINDOW product AS (PARTITION BY category_level_1, product_id)
)
SELECT
    category_level_1,
    count(*) AS observations,
    count(DISTINCT product_id) AS products,
    sum(x * y) / sum(x * x) AS elasticity
FROM centred
GROUP BY category_level_1
