SELECT fields[1] AS order_id,
       fields[2] AS customer_id,
       fields[3] AS order_status,
       fields[4]::TIMESTAMP AS order_purchase_timestamp,
       fields[5]::TIMESTAMP AS order_approved_at,
       fields[6]::TIMESTAMP AS order_delivered_carrier_date,
       fields[7]::TIMESTAMP AS order_delivered_customer_date,
       fields[8]::TIMESTAMP AS order_estimated_delivery_date
FROM loadable_records
WHERE source_table = 'orders'
