SELECT merchant_id, month_start, primary_category, avg_review_score, avg_delivery_days,
       count(*) OVER others AS other_merchants,
       median(avg_review_score) OVER others AS others_median_review_score,
       median(avg_delivery_days) OVER others AS others_median_delivery_days
FROM mart_peer_benchmarks
WINDOW others AS (
    PARTITION BY primary_category, month_start
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
