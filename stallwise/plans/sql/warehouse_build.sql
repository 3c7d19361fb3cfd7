SELECT *, (SELECT count(*) FROM quality_suite WHERE model = built.model AND NOT passed) AS failed_tests
FROM (
    SELECT 'stg_orders', 'staging', count(*), NULL FROM stg_orders
    UNION ALL SELECT 'stg_order_items', 'staging', count(*), sum(item_price) FROM stg_order_items
    UNION ALL SELECT 'stg_order_payments', 'staging', count(*), sum(payment_value) FROM stg_order_payments
    UNION ALL SELECT 'stg_order_reviews', 'staging', count(*), NULL FROM stg_order_reviews
    UNION ALL SELECT 'stg_products', 'staging', count(*), NULL FROM stg_products
    UNION ALL SELECT 'stg_sellers', 'staging', count(*), NULL FROM stg_sellers
    UNION ALL SELECT 'stg_customers', 'staging', count(*), NULL FROM stg_customers
    UNION ALL SELECT 'stg_category_translation', 'staging', count(*), NULL FROM stg_category_translation
    UNION ALL SELECT 'dim_date', 'core', count(*), NULL FROM dim_date
    UNION ALL SELECT 'dim_product', 'core', count(*), NULL FROM dim_product
    UNION ALL SELECT 'dim_merchant', 'core', count(*), sum(lifetime_gmv) FROM dim_merchant
    UNION ALL SELECT 'fct_orders', 'core', count(*), sum(item_revenue) FROM fct_orders
    UNION ALL SELECT 'fct_payments', 'core', count(*), sum(payment_value) FROM fct_payments
    UNION ALL SELECT 'mart_peer_benchmarks', 'marts', count(*), sum(gmv) FROM mart_peer_benchmarks
    UNION ALL SELECT 'mart_payment_mix', 'marts', count(*), sum(payment_volume) FROM mart_payment_mix
    UNION ALL SELECT 'mart_weekly_category_sales', 'marts', count(*), sum(total_sales) FROM mart_weekly_category_sales
) AS built(model, layer, row_count, amount_total)
