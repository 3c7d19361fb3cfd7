SELECT *, allocated_volume / sum(allocated_volume) OVER (PARTITION BY merchant_id) AS share_of_merchant_volume
FROM (
    SELECT seller_id AS merchant_id, payment_type, count(DISTINCT order_id) AS orders,
           sum(payment_value::DOUBLE * weight) AS allocated_volume
    FROM standing_payments
    JOIN (
        SELECT order_id, seller_id, sum(price)::DOUBLE / sum(sum(price)) OVER (PARTITION BY order_id) AS weight
        FROM raw_order_items
        WHERE price > 0 AND seller_id IS NOT NULL
        GROUP BY order_id, seller_id
    ) USING (order_id)
    WHERE payment_value > 0
    GROUP BY ALL
)
