WITH sold AS (
    SELECT date_day, product_category, order_id, item_revenue
    FROM delivered_sales JOIN dim_product USING (product_id) JOIN dim_date ON date_day = order_purchase_date
), grid AS (
    SELECT date_day, is_weekend, unnest((SELECT list(DISTINCT product_category) FROM sold)) AS product_category
    FROM dim_date
)
SELECT *, sum(total_sales) OVER (PARTITION BY product_category ORDER BY date_day ROWS 27 PRECEDING) AS sales_28d
FROM (
    SELECT date_day, product_category, is_weekend, coalesce(sum(item_revenue), 0) AS total_sales,
           count(DISTINCT order_id) AS orders
    FROM grid LEFT JOIN sold USING (date_day, product_category)
    GROUP BY ALL
)
