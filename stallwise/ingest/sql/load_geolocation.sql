SELECT fields[1] AS geolocation_zip_code_prefix,
       fields[2]::DOUBLE AS geolocation_lat,
       fields[3]::DOUBLE AS geolocation_lng,
       fields[4] AS geolocation_city,
       fields[5] AS geolocation_state
FROM loadable_records
WHERE source_table = 'geolocation'
