SELECT *, count(*) AS row_count
FROM (
    SELECT 'stg_orders', 'order_status', order_status FROM stg_orders
    WHERE order_status NOT IN ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled',
                               'unavailable')
    UNION ALL
    SELECT 'stg_order_payments', 'payment_type', payment_type FROM stg_order_payments
    WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
    UNION ALL
    SELECT 'stg_order_reviews', 'review_score', review_score::VARCHAR FROM stg_order_reviews
    WHERE review_score NOT BETWEEN 1 AND 5
) AS refused(model, column_name, bad_value)
GROUP BY ALL
