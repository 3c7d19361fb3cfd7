WITH parcels AS (
    SELECT seller_id AS merchant_id, date_trunc('month', order_purchase_date)::DATE AS month_start, order_id,
           bool_or(order_delivered_carrier_date > shipping_limit_date)::INTEGER AS handover,
           bool_or(order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)::INTEGER AS delivery
    FROM raw_order_items JOIN stg_orders USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
)
SELECT merchant_id, month_start, primary_category, count(*) AS orders,
       avg(handover) AS late_handover_rate,
       sum(sum(handover)) OVER rest / nullif(sum(count(handover)) OVER rest, 0) AS others_late_handover_rate,
       avg(delivery) AS late_delivery_rate,
       sum(sum(delivery)) OVER rest / nullif(sum(count(delivery)) OVER rest, 0) AS others_late_delivery_rate
FROM parcels JOIN dim_merchant USING (merchant_id)
GROUP BY merchant_id, month_start, primary_category
WINDOW rest AS (
    PARTITION BY primary_category, month_start
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
