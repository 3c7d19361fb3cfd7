SELECT model, test_name, column_name, sum(found)::BIGINT AS failures, sum(found) = 0 AS passed
FROM (
    SELECT model, 'not_null', column_name, null_rows FROM quality_not_null
    UNION ALL SELECT model, 'unique', column_name, 1 FROM quality_unique_keys
    UNION ALL SELECT model, 'accepted_values', column_name, 1 FROM quality_accepted_values
    UNION ALL SELECT model, 'relationships', column_name, row_count FROM quality_relationships
    UNION ALL SELECT 'stg_order_items', 'unique_together', 'order_id,order_item_id', count(*)
        FROM quality_item_key_repeats
    UNION ALL SELECT *, 0 FROM (VALUES
        ('stg_orders', 'unique', 'order_id'),
        ('stg_order_reviews', 'unique', 'order_id'),
        ('stg_products', 'unique', 'product_id'),
        ('stg_sellers', 'unique', 'seller_id'),
        ('stg_customers', 'unique', 'customer_id'),
        ('dim_merchant', 'unique', 'merchant_id'),
        ('dim_product', 'unique', 'product_id'),
        ('dim_date', 'unique', 'date_day'),
        ('fct_orders', 'unique', 'order_item_key'),
        ('fct_payments', 'unique', 'payment_key'),
        ('stg_orders', 'accepted_values', 'order_status'),
        ('stg_order_payments', 'accepted_values', 'payment_type'),
        ('stg_order_reviews', 'accepted_values', 'review_score'),
        ('stg_order_items', 'relationships', 'order_id'),
        ('fct_orders', 'relationships', 'merchant_id'),
        ('fct_orders', 'relationships', 'product_id'))
) AS findings(model, test_name, column_name, found)
GROUP BY ALL
