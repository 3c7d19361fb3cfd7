SELECT primary_category, month_start, count(*) AS selling_merchants, sum(gmv) AS group_gmv,
       max(share) AS largest_share, 1 / sum(share * share) AS effective_merchants,
       count(*) < 5 OR 2 * max(gmv) > sum(gmv) AS is_revealing
FROM (
    SELECT *, gmv::DOUBLE / (sum(gmv) OVER (PARTITION BY primary_category, month_start))::DOUBLE AS share
    FROM mart_peer_benchmarks
    WHERE gmv > 0
)
GROUP BY primary_category, month_start
