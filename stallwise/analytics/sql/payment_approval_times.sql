SELECT date_trunc('month', order_purchase_date)::DATE AS month_start, payment_type,
       count(*) AS orders, count(waited) AS timed_orders,
       median(waited) AS median_approval_hours, quantile_cont(waited, 0.9) AS p90_approval_hours
FROM (
    SELECT DISTINCT order_id, payment_type, order_purchase_date,
           (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3.6e9 AS waited
    FROM raw_order_payments JOIN stg_orders USING (order_id)
)
GROUP BY ALL
