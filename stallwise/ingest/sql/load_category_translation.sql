SELECT fields[1] AS product_category_name,
       fields[2] AS product_category_name_english
FROM loadable_records
WHERE source_table = 'category_translation'
