WITH RECURSIVE smoothed(merchant_id, week_start, weeks, alpha, level, squares) AS (
    SELECT merchant_id, min(week_start), 1::BIGINT, unnest(range(1, 10)) / 10, arg_min(sales, week_start)::DOUBLE, 0::DOUBLE
    FROM merchant_weeks GROUP BY merchant_id
    UNION ALL
    SELECT week.merchant_id, week.week_start, weeks + 1, alpha,
           level + alpha * (sales::DOUBLE - level), squares + (sales::DOUBLE - level) ** 2
    FROM smoothed
    JOIN merchant_weeks AS week ON week.merchant_id = smoothed.merchant_id AND week.week_start = smoothed.week_start + 7
)
SELECT merchant_id, weeks AS history_weeks, min(alpha) AS alpha, 4 * arg_min(level, alpha) AS next_four_weeks_sales
FROM (
    SELECT * FROM smoothed WHERE week_start = DATE '2018-08-13'
    QUALIFY squares <= min(squares) OVER (PARTITION BY merchant_id) * (1 + 1e-9)
)
GROUP BY ALL
