SELECT (row_number() OVER (ORDER BY total_sales DESC NULLS LAST, product_category))::INTEGER AS sales_rank, *
FROM (SELECT product_category, sum(total_sales) AS total_sales FROM mart_weekly_category_sales GROUP BY ALL)
QUALIFY sales_rank <= 10
