WITH dated AS (
    SELECT *, min(month_start) OVER (PARTITION BY merchant_id) AS cohort_month,
           date_diff('month', cohort_month, month_start) AS age
    FROM mart_peer_benchmarks
    WHERE month_start IS NOT NULL
), cells AS (
    SELECT cohort_month, count(DISTINCT merchant_id) AS cohort_size,
           unnest(range(date_diff('month', cohort_month, (SELECT max(month_start) FROM dated)) + 1)) AS age
    FROM dated
    GROUP BY cohort_month
)
SELECT cohort_month, age::INTEGER AS months_since_first, cohort_size, count(merchant_id) AS active_merchants,
       coalesce(sum(gmv), 0) AS gmv, count(merchant_id) / cohort_size AS retention
FROM cells LEFT JOIN dated USING (cohort_month, age)
GROUP BY cohort_month, age, cohort_size
