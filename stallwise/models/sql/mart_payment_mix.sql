SELECT *, payment_volume::DOUBLE / nullif(sum(payment_volume) OVER (PARTITION BY month_start), 0) AS share_of_monthly_volume
FROM (
    SELECT month_start, payment_type, count(*) AS payment_count, sum(payment_value) AS payment_volume,
           avg(payment_installments) AS avg_installments
    FROM standing_payments GROUP BY ALL
)
