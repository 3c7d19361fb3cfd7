WITH ancestry(model, ancestors) AS (VALUES
    ('dim_product', ['stg_products', 'stg_category_translation']),
    ('dim_merchant', ['stg_sellers', 'stg_order_items', 'dim_product', 'stg_products', 'stg_category_translation']),
    ('fct_orders', ['stg_order_items', 'stg_orders', 'stg_order_reviews']),
    ('fct_payments', ['stg_order_payments', 'stg_orders']),
    ('mart_payment_mix', ['fct_payments', 'stg_order_payments', 'stg_orders']),
    ('mart_weekly_category_sales', ['fct_orders', 'stg_order_items', 'stg_orders', 'stg_order_reviews',
                                    'dim_product', 'stg_products', 'stg_category_translation']),
    ('mart_peer_benchmarks', ['fct_orders', 'stg_order_items', 'stg_orders', 'stg_order_reviews', 'dim_merchant',
                              'stg_sellers', 'dim_product', 'stg_products', 'stg_category_translation'])
), judged AS (
    SELECT *, coalesce(list_has_any(ancestors, list(model) FILTER (failed_tests > 0) OVER ()), false) AS held_back
    FROM warehouse_build LEFT JOIN ancestry USING (model)
)
SELECT model, CASE WHEN held_back THEN 'skipped' WHEN failed_tests > 0 THEN 'failed' ELSE 'passed' END AS status,
       CASE WHEN NOT held_back THEN row_count END AS row_count,
       CASE WHEN NOT held_back THEN failed_tests END AS failed_tests
FROM judged
