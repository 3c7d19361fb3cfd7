SELECT fields[1] AS seller_id,
       fields[2] AS seller_zip_code_prefix,
       fields[3] AS seller_city,
       fields[4] AS seller_state
FROM loadable_records
WHERE source_table = 'sellers'
