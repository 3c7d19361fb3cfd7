SELECT fields[1] AS order_id,
       fields[2]::BIGINT AS order_item_id,
       fields[3] AS product_id,
       fields[4] AS seller_id,
       fields[5]::TIMESTAMP AS shipping_limit_date,
       fields[6]::DECIMAL(38, 9) AS price,
       fields[7]::DECIMAL(38, 9) AS freight_value
FROM loadable_records
WHERE source_table = 'order_items'
