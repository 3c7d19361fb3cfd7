SELECT file_name, export_date, source_table,
       CASE WHEN fields IS NOT DISTINCT FROM names THEN 'match'
            WHEN list_sort(fields) IS NOT DISTINCT FROM list_sort(names) THEN 'reordered'
            ELSE 'different' END AS verdict,
       len(list_filter(names, lambda name: NOT coalesce(list_contains(fields, name), false))) AS missing_columns
FROM split_records
WHERE record_no = 0
