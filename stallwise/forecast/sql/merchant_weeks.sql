WITH sold AS (
    SELECT merchant_id, week_start, sum(item_revenue) AS sales
    FROM delivered_sales SEMI JOIN raw_sellers ON seller_id = merchant_id
    WHERE in_training_window
    GROUP BY ALL
)
SELECT merchant_id, week_start, coalesce(sales, 0) AS sales
FROM (
    SELECT merchant_id, unnest(generate_series(min(week_start), DATE '2018-08-13', INTERVAL 7 DAY))::DATE AS week_start
    FROM sold GROUP BY merchant_id
)
LEFT JOIN sold USING (merchant_id, week_start)
