SELECT ['week_category', 'week', 'category', 'total'][grouping(week_start, product_category) + 1] AS grain,
       week_start, product_category, count(DISTINCT order_id) AS orders, count(DISTINCT merchant_id) AS merchants
FROM delivered_sales JOIN dim_product USING (product_id)
WHERE in_training_window
GROUP BY CUBE (week_start, product_category)
