SELECT source_table, fields
FROM judged_records
WHERE export_date = (SELECT max(export_date) FROM export_records)
QUALIFY count(reason) OVER (PARTITION BY source_table) = 0
