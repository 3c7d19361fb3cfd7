SELECT d::DATE AS date_day, year(d)::INTEGER AS year, month(d)::INTEGER AS month, strftime(d, '%Y-%m') AS year_month,
       make_date(year(d), month(d), 1) AS month_start, d::DATE - (isodow(d) - 1)::INTEGER AS week_start,
       dayname(d) AS day_name, isodow(d) > 5 AS is_weekend
FROM generate_series(DATE '2016-01-01', DATE '2019-12-31', INTERVAL 1 DAY) AS days(d)
