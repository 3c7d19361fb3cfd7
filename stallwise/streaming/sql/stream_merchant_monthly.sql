SELECT merchant_id, month_start, count(*) AS item_count, sum(item_revenue) AS gmv, count(DISTINCT order_id) AS orders,
       gmv::DOUBLE / count(DISTINCT order_id) AS avg_order_value
FROM delivered_sales
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id, month_start
