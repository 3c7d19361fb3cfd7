SELECT primary_category, merchant_id, month_start, gmv, category_median_gmv, category_peer_count, gmv_vs_median_pct
FROM mart_peer_benchmarks
WHERE primary_category = (
    SELECT primary_category FROM mart_peer_benchmarks
    GROUP BY primary_category ORDER BY sum(gmv) DESC NULLS LAST, primary_category LIMIT 1)
