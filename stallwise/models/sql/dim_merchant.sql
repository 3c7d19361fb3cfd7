SELECT seller_id AS merchant_id, seller_city AS merchant_city, seller_state AS merchant_state,
       coalesce(best.product_category, 'unknown') AS primary_category, first_active_date, lifetime_orders, lifetime_gmv
FROM stg_sellers
LEFT JOIN (
    SELECT seller_id, min(shipping_limit_date)::DATE AS first_active_date,
           count(DISTINCT order_id) AS lifetime_orders, sum(price) AS lifetime_gmv
    FROM raw_order_items GROUP BY ALL
) USING (seller_id)
LEFT JOIN merchant_category_sales AS best ON best.merchant_id = seller_id AND best.category_rank = 1
