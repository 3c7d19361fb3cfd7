SELECT week_start, product_category,
       CASE WHEN was.orders IS NULL THEN 'added' WHEN now.orders IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       was.total_sales AS old_total_sales, now.total_sales AS new_total_sales,
       was.orders AS old_orders, now.orders AS new_orders
FROM mart_weekly_category_sales AS was
FULL JOIN updated_weekly_sales AS now USING (week_start, product_category)
WHERE was.total_sales IS DISTINCT FROM now.total_sales OR was.orders IS DISTINCT FROM now.orders
