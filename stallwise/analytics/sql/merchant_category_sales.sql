SELECT *, (row_number() OVER (own ORDER BY category_revenue DESC NULLS LAST, product_category))::INTEGER AS category_rank,
       category_revenue::DOUBLE / nullif(sum(category_revenue) OVER own, 0) AS revenue_share
FROM (
    SELECT seller_id AS merchant_id, product_category, sum(price) AS category_revenue
    FROM raw_order_items JOIN raw_sellers USING (seller_id) JOIN dim_product USING (product_id)
    GROUP BY ALL
)
WINDOW own AS (PARTITION BY merchant_id)
