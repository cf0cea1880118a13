-- The loaded records as maps from column name to field. Each delivery is later than all raw rows.
SELECT source_name,
       map(names, [nullif(fields[i], '') FOR i IN generate_series(1, len(names))]) AS r,
       map(names, [CASE WHEN regexp_full_match(fields[i], '\d{4}-\d\d-\d\d')
                        THEN TRY_CAST(fields[i] AS DATE) END
                   FOR i IN generate_series(1, len(names))]) AS dates,
       map(names, [CASE WHEN regexp_full_match(fields[i], '\s*[+-]?\d+\s*')
                        THEN TRY_CAST(fields[i] AS BIGINT) END
                   FOR i IN generate_series(1, len(names))]) AS integers,
       TIMESTAMP '3000-01-01' + to_days(delivery_no) AS _ingest_ts,
       file_name AS _source_file
FROM ${loaded_lines}
WHERE is_record
