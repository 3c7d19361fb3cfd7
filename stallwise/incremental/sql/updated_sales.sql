SELECT order_id, product_id, seller_id AS merchant_id, price, review_score, order_purchase_timestamp::DATE AS bought,
       order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS delivery_days
FROM (
    SELECT * EXCLUDE (last_update_id) FROM newest_updates
    UNION ALL
    SELECT * FROM raw_orders ANTI JOIN raw_order_updates USING (order_id)
)
JOIN raw_order_items USING (order_id)
LEFT JOIN stg_order_reviews USING (order_id)
WHERE order_status = 'delivered'
