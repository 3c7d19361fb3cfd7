SELECT order_id || '-' || payment_sequential AS payment_key, payment.*, order_purchase_date, order_status
FROM raw_order_payments AS payment JOIN stg_orders USING (order_id)
