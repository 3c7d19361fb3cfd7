SELECT order_id || '-' || order_item_id AS order_item_key, order_id, order_item_id, product_id, seller_id AS merchant_id,
       customer_id, order_status, order_purchase_timestamp, order_purchase_date, delivery_days, review_score,
       price AS item_revenue, freight_value, price + freight_value AS total_charge
FROM raw_order_items JOIN stg_orders USING (order_id) LEFT JOIN stg_order_reviews USING (order_id)
