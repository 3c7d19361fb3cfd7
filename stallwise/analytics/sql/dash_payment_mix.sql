SELECT month_start,
       coalesce(sum(volume) FILTER (kind = 'credit_card'), 0)::DOUBLE / nullif(sum(volume), 0) AS credit_card,
       coalesce(sum(volume) FILTER (kind = 'boleto'), 0)::DOUBLE / nullif(sum(volume), 0) AS boleto,
       coalesce(sum(volume) FILTER (kind = 'voucher'), 0)::DOUBLE / nullif(sum(volume), 0) AS voucher,
       coalesce(sum(volume) FILTER (kind = 'debit_card'), 0)::DOUBLE / nullif(sum(volume), 0) AS debit_card,
       coalesce(sum(volume) FILTER (kind = 'not_defined'), 0)::DOUBLE / nullif(sum(volume), 0) AS not_defined,
       coalesce(sum(volume) FILTER (kind = 'other_types'), 0)::DOUBLE / nullif(sum(volume), 0) AS other_types
FROM (
    SELECT month_start, payment_volume AS volume,
           CASE WHEN payment_type IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
                THEN payment_type ELSE 'other_types' END AS kind
    FROM mart_payment_mix
    WHERE month_start IS NOT NULL
)
GROUP BY month_start
