-- For each staged row, its key in each mart that it reaches.
UNPIVOT (
    SELECT
        file_day,
        product_id AS dim_product,
        brand_id AS dim_brand,
        seller_id::BIGINT AS dim_seller,
        category_id AS dim_category,
        delivery_id AS dim_delivery,
        CASE WHEN price > 0 THEN snapshot_id END AS fact_product_snapshot
    FROM ${keyed_staged_rows}
) ON COLUMNS(* EXCLUDE (file_day)) INTO NAME table_name VALUE key
