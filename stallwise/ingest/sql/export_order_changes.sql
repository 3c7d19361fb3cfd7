WITH exports AS (
    SELECT export_date, lag(export_date) OVER in_time AS earlier, lead(export_date) OVER in_time AS later
    FROM (SELECT DISTINCT export_date FROM export_records WHERE source_table = 'orders')
    WINDOW in_time AS (ORDER BY export_date)
), images AS (
    SELECT export_date, earlier, later, fields[1] AS order_id, arg_max(fields, record_id) AS image
    FROM judged_records JOIN exports USING (export_date)
    WHERE source_table = 'orders' AND reason IS NULL AND fields[1] IS NOT NULL
    GROUP BY ALL
)
SELECT export_date, order_id,
       CASE WHEN was IS NULL THEN 'added' WHEN image IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       was[3] AS old_status, image[3] AS new_status
FROM (SELECT later AS export_date, order_id, image AS was FROM images WHERE later IS NOT NULL)
FULL JOIN (SELECT * FROM images WHERE earlier IS NOT NULL) USING (export_date, order_id)
WHERE was IS DISTINCT FROM image
