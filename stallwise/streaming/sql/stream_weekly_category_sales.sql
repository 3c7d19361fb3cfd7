SELECT * FROM mart_weekly_category_sales
