SELECT *,
       median(gmv::DOUBLE) OVER peers AS category_median_gmv,
       median(avg_order_value) OVER peers AS category_median_aov,
       count(*) OVER peers AS category_peer_count,
       gmv::DOUBLE / nullif(category_median_gmv, 0) - 1 AS gmv_vs_median_pct,
       avg_order_value / nullif(category_median_aov, 0) - 1 AS aov_vs_median_pct
FROM (
    SELECT merchant_id, merchant_city, merchant_state, primary_category, date_trunc('month', bought)::DATE AS month_start,
           sum(price) AS gmv, count(DISTINCT order_id) AS orders,
           gmv::DOUBLE / count(DISTINCT order_id) AS avg_order_value,
           avg(review_score) AS avg_review_score, avg(delivery_days) AS avg_delivery_days
    FROM updated_sales JOIN dim_merchant USING (merchant_id)
    GROUP BY merchant_id, merchant_city, merchant_state, primary_category, month_start
)
WINDOW peers AS (PARTITION BY primary_category, month_start)
