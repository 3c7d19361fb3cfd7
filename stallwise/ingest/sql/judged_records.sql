SELECT *, CASE WHEN NOT well_shaped THEN 'shape' WHEN column_name IS NOT NULL THEN 'value' END AS reason
FROM (
    SELECT *, len(fields) IS NOT DISTINCT FROM len(names) AS well_shaped,
           CASE WHEN well_shaped THEN names[list_position(list_transform(fields, lambda field, place:
               field IS NULL OR CASE kinds[place]
                   WHEN 'whole' THEN regexp_full_match(field, '-?\d+') AND TRY_CAST(field AS BIGINT) IS NOT NULL
                   WHEN 'money' THEN regexp_full_match(field, '-?0*\d{1,29}(\.\d{1,9}0*)?')
                   WHEN 'real' THEN regexp_full_match(field, '-?\d+(\.\d+)?')
                                    AND coalesce(isfinite(TRY_CAST(field AS DOUBLE)), false)
                   WHEN 'time' THEN TRY_CAST(field AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM field AND length(field) = 19
                   ELSE true
               END), false)] END AS column_name
    FROM split_records
    WHERE record_no <> 0
)
