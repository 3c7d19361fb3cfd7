SELECT DISTINCT ON (order_id) * EXCLUDE (update_id, changed_at, received_at), update_id AS last_update_id
FROM raw_order_updates
ORDER BY changed_at DESC, update_id DESC
