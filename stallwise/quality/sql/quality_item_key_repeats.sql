SELECT order_id, order_item_id, count(*) AS n FROM raw_order_items GROUP BY ALL HAVING n > 1
