SELECT *, CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",\r\n]*),)*') THEN list_transform(
           regexp_extract_all(text || ',', '("([^"]|"")*"|[^",\r\n]*),', 1),
           lambda field: nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, ''))
       END AS fields
FROM (
    SELECT *, CASE WHEN record_no = 0 THEN regexp_replace(record_text, '^\x{FEFF}', '') ELSE record_text END AS text
    FROM export_records JOIN source_columns USING (source_table)
)
