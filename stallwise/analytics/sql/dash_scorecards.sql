SELECT sum(gmv) AS total_gmv, coalesce(sum(orders), 0)::BIGINT AS total_orders,
       sum(gmv)::DOUBLE / sum(orders) AS avg_order_value, avg(avg_review_score) AS avg_review_score
FROM mart_peer_benchmarks
