SELECT date_trunc('week', bought)::DATE AS week_start, product_category,
       sum(price) AS total_sales, count(DISTINCT order_id) AS orders
FROM updated_sales JOIN dim_product USING (product_id)
WHERE bought BETWEEN DATE '2017-01-02' AND DATE '2018-08-19'
GROUP BY ALL
