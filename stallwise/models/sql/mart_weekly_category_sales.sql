SELECT week_start, product_category, sum(item_revenue) AS total_sales, count(DISTINCT order_id) AS orders
FROM delivered_sales JOIN dim_product USING (product_id)
WHERE in_training_window
GROUP BY ALL
