SELECT *, date_trunc('month', order_purchase_date)::DATE AS month_start,
       date_trunc('week', order_purchase_date)::DATE AS week_start,
       order_purchase_date BETWEEN DATE '2017-01-02' AND DATE '2018-08-19' AS in_training_window
FROM fct_orders
WHERE order_status = 'delivered'
