SELECT * FROM newest_updates
UNION ALL
SELECT DISTINCT *, NULL FROM raw_orders ANTI JOIN raw_order_updates USING (order_id)
