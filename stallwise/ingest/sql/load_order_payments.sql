SELECT fields[1] AS order_id,
       fields[2]::BIGINT AS payment_sequential,
       fields[3] AS payment_type,
       fields[4]::BIGINT AS payment_installments,
       fields[5]::DECIMAL(38, 9) AS payment_value
FROM loadable_records
WHERE source_table = 'order_payments'
