SELECT mart, outcome, count(*) AS item_rows, coalesce(sum(item_revenue), 0) AS revenue
FROM (
    SELECT 'mart_peer_benchmarks', item_revenue, CASE
               WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
               WHEN seller_id IS NULL THEN 'unknown_merchant'
               ELSE 'included' END
    FROM fct_orders LEFT JOIN raw_sellers ON seller_id = merchant_id
    UNION ALL
    SELECT 'mart_weekly_category_sales', item_revenue, CASE
               WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
               WHEN product_category IS NULL THEN 'unknown_product'
               WHEN order_purchase_date BETWEEN DATE '2017-01-02' AND DATE '2018-08-19' THEN 'included'
               ELSE 'outside_window' END
    FROM fct_orders LEFT JOIN dim_product USING (product_id)
) AS outcomes(mart, item_revenue, outcome)
GROUP BY ALL
