SELECT *, count(*) AS row_count
FROM (
    SELECT 'stg_orders', 'order_id', order_id FROM stg_orders
    UNION ALL SELECT 'stg_order_reviews', 'order_id', order_id FROM stg_order_reviews
    UNION ALL SELECT 'stg_products', 'product_id', product_id FROM stg_products
    UNION ALL SELECT 'stg_sellers', 'seller_id', seller_id FROM stg_sellers
    UNION ALL SELECT 'stg_customers', 'customer_id', customer_id FROM stg_customers
    UNION ALL SELECT 'dim_merchant', 'merchant_id', merchant_id FROM dim_merchant
    UNION ALL SELECT 'dim_product', 'product_id', product_id FROM dim_product
    UNION ALL SELECT 'dim_date', 'date_day', date_day::VARCHAR FROM dim_date
    UNION ALL SELECT 'fct_orders', 'order_item_key', order_item_key FROM fct_orders
    UNION ALL SELECT 'fct_payments', 'payment_key', payment_key FROM fct_payments
) AS keys(model, column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
