SELECT *, CASE
           WHEN order_id IS NULL OR order_item_id IS NULL THEN 'null_key'
           WHEN count(*) OVER (PARTITION BY order_id, order_item_id) > 1 THEN 'conflicting_key'
           WHEN price IS NULL THEN 'null_price'
           WHEN order_id NOT IN (SELECT order_id FROM raw_orders) THEN 'unknown_order'
           WHEN seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM raw_sellers) THEN 'unknown_seller'
           WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM raw_products) THEN 'unknown_product'
       END AS reason
FROM (SELECT *, count(*) AS copies FROM raw_order_items GROUP BY ALL)
QUALIFY reason IS NOT NULL
