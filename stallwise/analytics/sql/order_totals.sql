SELECT order_id, customer_id, order_status, order_purchase_date, delivery_days, review_score,
       count(*) AS item_count, count(DISTINCT merchant_id) AS merchant_count,
       sum(item_revenue) AS item_revenue, sum(freight_value) AS freight_value, sum(total_charge) AS total_charge
FROM fct_orders
GROUP BY ALL
