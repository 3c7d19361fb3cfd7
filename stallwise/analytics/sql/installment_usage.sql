SELECT month_start, payment_installments, count(*) AS payment_count, sum(payment_value) AS payment_volume,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share_of_card_payments
FROM standing_payments
WHERE payment_type = 'credit_card'
GROUP BY month_start, payment_installments
