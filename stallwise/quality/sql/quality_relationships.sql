SELECT *, count(*) AS row_count
FROM (
    SELECT 'stg_order_items', 'order_id', order_id FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
    UNION ALL SELECT 'fct_orders', 'merchant_id', merchant_id FROM fct_orders ANTI JOIN dim_merchant USING (merchant_id)
    UNION ALL SELECT 'fct_orders', 'product_id', product_id FROM fct_orders ANTI JOIN dim_product USING (product_id)
) AS orphans(model, column_name, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
