SELECT record_id, export_date, source_table, file_name, record_no, reason, column_name
FROM judged_records
WHERE reason IS NOT NULL
