SELECT order_id, order_status, coalesce(prices, 0) + coalesce(freight, 0) AS charged, coalesce(payments, 0) AS paid,
       paid - charged AS difference,
       CASE WHEN item_rows IS NULL THEN 'no_items' WHEN payment_rows IS NULL THEN 'no_payments'
            WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM (SELECT DISTINCT order_id, order_status FROM raw_orders)
LEFT JOIN (
    SELECT order_id, sum(price) AS prices, sum(freight_value) AS freight, count(*) AS item_rows
    FROM raw_order_items GROUP BY ALL
) USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(payment_value) AS payments, count(*) AS payment_rows FROM raw_order_payments GROUP BY ALL
) USING (order_id)
WHERE difference <> 0
