WITH types AS (
    SELECT 'public_entities' AS source_name, * FROM (DESCRIBE public_entities)
    UNION ALL SELECT 'performance_indicators', * FROM (DESCRIBE performance_indicators)
    UNION ALL SELECT 'performance_measurements', * FROM (DESCRIBE performance_measurements)
    UNION ALL SELECT 'beneficiary_satisfaction', * FROM (DESCRIBE beneficiary_satisfaction)
    UNION ALL SELECT 'training_programs', * FROM (DESCRIBE training_programs)
), fields AS (
    SELECT source_name, file_name, n, line, len(fields) - len(names) AS surplus,
           unnest(names) AS column_name, unnest(fields) AS text
    FROM ${loaded_lines}
    WHERE is_record AND source_name IN (SELECT source_name FROM types)
), records AS (
    SELECT source_name, file_name, n, line, surplus,
           string_agg(column_name, ',' ORDER BY column_name) FILTER (text <> '' AND CASE
               WHEN column_type = 'DOUBLE' THEN TRY_CAST(text AS DOUBLE) IS NULL
               WHEN column_type = 'DATE'
               THEN NOT regexp_full_match(text, '\d{4}-\d\d-\d\d') OR TRY_CAST(text AS DATE) IS NULL
               WHEN column_type = 'INTEGER'
               THEN regexp_matches(text, '[.eE]') OR TRY_CAST(text AS INT) IS NULL
               WHEN column_type = 'BIGINT'
               THEN regexp_matches(text, '[.eE]') OR TRY_CAST(text AS BIGINT) IS NULL
           END) AS bad
    FROM fields
    LEFT JOIN types USING (source_name, column_name)
    GROUP BY source_name, file_name, n, line, surplus
)
SELECT source_name, file_name,
       CASE sign(surplus) WHEN -1 THEN 'too_few_fields' WHEN 1 THEN 'too_many_fields'
            ELSE 'bad_value' END AS reason,
       coalesce(bad, '') AS bad_columns,
       line AS raw_line
FROM records
WHERE surplus <> 0 OR bad IS NOT NULL
