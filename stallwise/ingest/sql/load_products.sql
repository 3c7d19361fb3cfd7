SELECT fields[1] AS product_id,
       fields[2] AS product_category_name,
       fields[3]::BIGINT AS product_name_lenght,
       fields[4]::BIGINT AS product_description_lenght,
       fields[5]::BIGINT AS product_photos_qty,
       fields[6]::BIGINT AS product_weight_g,
       fields[7]::BIGINT AS product_length_cm,
       fields[8]::BIGINT AS product_height_cm,
       fields[9]::BIGINT AS product_width_cm
FROM loadable_records
WHERE source_table = 'products'
