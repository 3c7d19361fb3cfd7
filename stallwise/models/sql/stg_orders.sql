SELECT order_id, customer_id, order_status, order_purchase_timestamp,
       order_purchase_timestamp::DATE AS order_purchase_date,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INTEGER AS delivery_days
FROM raw_orders
