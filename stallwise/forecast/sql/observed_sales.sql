SELECT product_category, week_start, total_sales::DOUBLE AS sales
FROM mart_weekly_category_sales
WHERE total_sales IS NOT NULL
