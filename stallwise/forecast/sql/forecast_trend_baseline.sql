SELECT product_category, week_start, observed_weeks, weekly_slope,
       mean_sales + weekly_slope * ((week_start - DATE '2017-01-02') / 7 - mean_week) AS forecast_value
FROM (
    SELECT product_category, max(week_start) + unnest([7, 14, 21, 28]) AS week_start, count(*) AS observed_weeks,
           CASE WHEN count(*) > 1 THEN regr_slope(sales, week) ELSE 0 END AS weekly_slope,
           avg(sales) AS mean_sales, avg(week) AS mean_week
    FROM (SELECT *, (week_start - DATE '2017-01-02') / 7 AS week FROM observed_sales)
    GROUP BY product_category
)
