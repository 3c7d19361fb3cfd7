WITH slots AS (
    SELECT export_date, unnest(tables) AS source_table, generate_subscripts(tables, 1) AS place
    FROM (
        SELECT DISTINCT export_date, ['orders', 'order_items', 'order_payments', 'order_reviews', 'products', 'sellers',
                                      'customers', 'geolocation', 'category_translation'] AS tables
        FROM export_records
    )
), outcomes AS (
    SELECT export_date, source_table, coalesce(records, 0) AS records,
           CASE WHEN present IS NULL THEN 'missing'
                WHEN count(present) OVER export < 9 THEN 'blocked'
                WHEN place = min(place) FILTER (bad > 0) OVER export THEN 'failed'
                WHEN place > min(place) FILTER (bad > 0) OVER export THEN 'skipped'
                ELSE 'loaded' END AS status
    FROM slots
    NATURAL LEFT JOIN (SELECT DISTINCT export_date, source_table, true AS present FROM export_records)
    NATURAL LEFT JOIN (
        SELECT export_date, source_table, count(*) AS records, count(reason) AS bad FROM judged_records GROUP BY ALL
    )
    WINDOW export AS (PARTITION BY export_date)
)
SELECT export_date, source_table, status,
       last_value(CASE WHEN status = 'loaded' THEN records END IGNORE NULLS)
           OVER (PARTITION BY source_table ORDER BY export_date) AS row_count
FROM outcomes
