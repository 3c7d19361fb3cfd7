SELECT grid.product_category, grid.week_start,
       earlier.sales + (later.sales - earlier.sales) * (grid.week_start - earlier.week_start)
           / greatest(later.week_start - earlier.week_start, 1) AS total_sales,
       earlier.week_start < grid.week_start AS is_filled
FROM (
    SELECT product_category, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM observed_sales SEMI JOIN top_categories USING (product_category)
    GROUP BY product_category
) AS grid
ASOF JOIN observed_sales AS earlier
    ON earlier.product_category = grid.product_category AND earlier.week_start <= grid.week_start
ASOF JOIN observed_sales AS later
    ON later.product_category = grid.product_category AND later.week_start >= grid.week_start
