SELECT order_id, order_status, update_id AS last_update_id, changed_at AS last_changed_at,
       count(*) OVER own AS update_count,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) OVER own AS late_updates
FROM (SELECT DISTINCT * FROM raw_order_updates)
WINDOW own AS (PARTITION BY order_id)
QUALIFY row_number() OVER (own ORDER BY changed_at DESC, update_id DESC) = 1
