SELECT customer_unique_id, count(DISTINCT order_id) AS orders, count(DISTINCT merchant_id) AS merchants,
       sum(item_revenue) AS lifetime_gmv, min(order_purchase_date) AS first_purchase_date,
       max(order_purchase_date) AS last_purchase_date, count(DISTINCT order_id) >= 2 AS is_repeat_buyer
FROM delivered_sales JOIN raw_customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
GROUP BY ALL
