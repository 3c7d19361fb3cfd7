SELECT record.export_date, record.source_table, count(DISTINCT record.file_name) AS files,
       count(judged.record_id) - count(reason) AS loaded_records, count(reason) AS bad_records,
       coalesce(sum(len(fields) - list_count(fields)) FILTER (reason IS NULL), 0)::BIGINT AS null_fields
FROM export_records AS record
SEMI JOIN source_columns USING (source_table)
LEFT JOIN judged_records AS judged ON judged.record_id = record.record_id
GROUP BY ALL
