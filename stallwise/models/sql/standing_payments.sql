SELECT *, date_trunc('month', order_purchase_date)::DATE AS month_start
FROM fct_payments
WHERE order_status <> 'canceled'
