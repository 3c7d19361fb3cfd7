SELECT *
FROM (
    SELECT 'stg_orders', 'order_id', count(*) - count(order_id), count(*) FROM stg_orders
    UNION ALL SELECT 'stg_order_reviews', 'order_id', count(*) - count(order_id), count(*) FROM stg_order_reviews
    UNION ALL SELECT 'stg_products', 'product_id', count(*) - count(product_id), count(*) FROM stg_products
    UNION ALL SELECT 'stg_sellers', 'seller_id', count(*) - count(seller_id), count(*) FROM stg_sellers
    UNION ALL SELECT 'stg_customers', 'customer_id', count(*) - count(customer_id), count(*) FROM stg_customers
    UNION ALL SELECT 'dim_merchant', 'merchant_id', count(*) - count(merchant_id), count(*) FROM dim_merchant
    UNION ALL SELECT 'dim_product', 'product_id', count(*) - count(product_id), count(*) FROM dim_product
    UNION ALL SELECT 'dim_date', 'date_day', count(*) - count(date_day), count(*) FROM dim_date
    UNION ALL SELECT 'fct_orders', 'order_item_key', count(*) - count(order_item_key), count(*) FROM fct_orders
    UNION ALL SELECT 'fct_payments', 'payment_key', count(*) - count(payment_key), count(*) FROM fct_payments
    UNION ALL SELECT 'stg_order_items', 'order_id', count(*) - count(order_id), count(*) FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'item_price', count(*) - count(item_price), count(*) FROM stg_order_items
    UNION ALL SELECT 'stg_order_payments', 'order_id', count(*) - count(order_id), count(*) FROM stg_order_payments
    UNION ALL SELECT 'fct_orders', 'merchant_id', count(*) - count(merchant_id), count(*) FROM fct_orders
    UNION ALL SELECT 'fct_payments', 'payment_value', count(*) - count(payment_value), count(*) FROM fct_payments
    UNION ALL SELECT 'mart_peer_benchmarks', 'merchant_id', count(*) - count(merchant_id), count(*)
        FROM mart_peer_benchmarks
    UNION ALL SELECT 'mart_peer_benchmarks', 'month_start', count(*) - count(month_start), count(*)
        FROM mart_peer_benchmarks
    UNION ALL SELECT 'mart_peer_benchmarks', 'gmv', count(*) - count(gmv), count(*) FROM mart_peer_benchmarks
    UNION ALL SELECT 'mart_weekly_category_sales', 'week_start', count(*) - count(week_start), count(*)
        FROM mart_weekly_category_sales
    UNION ALL SELECT 'mart_weekly_category_sales', 'product_category', count(*) - count(product_category), count(*)
        FROM mart_weekly_category_sales
    UNION ALL SELECT 'mart_payment_mix', 'payment_type', count(*) - count(payment_type), count(*)
        FROM mart_payment_mix
) AS counts(model, column_name, null_rows, total_rows)
