SELECT *, median(growth) OVER peers AS peer_median_growth, count(growth) OVER peers AS peers_with_growth
FROM (
    SELECT merchant_id, month_start, primary_category, gmv, previous_gmv,
           CASE WHEN previous_gmv > 0 THEN (gmv - previous_gmv)::DOUBLE / previous_gmv::DOUBLE END AS growth
    FROM mart_peer_benchmarks
    LEFT JOIN (
        SELECT merchant_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, gmv AS previous_gmv
        FROM mart_peer_benchmarks
    ) USING (merchant_id, month_start)
    WHERE month_start IS NOT NULL
)
WINDOW peers AS (PARTITION BY primary_category, month_start)
