SELECT merchant_id, month_start, primary_category, gmv, count(*) OVER peers AS peer_count,
       rank() OVER (peers ORDER BY gmv DESC) AS gmv_rank, percent_rank() OVER (peers ORDER BY gmv) AS gmv_percentile,
       quantile_cont(gmv::DOUBLE, 0.25) OVER peers AS peer_p25_gmv,
       quantile_cont(gmv::DOUBLE, 0.75) OVER peers AS peer_p75_gmv
FROM mart_peer_benchmarks
WHERE gmv IS NOT NULL
WINDOW peers AS (PARTITION BY primary_category, month_start)
