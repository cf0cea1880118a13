SELECT 'clean_' || source_table AS table_name, checked || '_not_null' AS rule_name, action,
       count(_ingest_ts) AS checked_rows,
       if(action = 'drop', count(id), count(day)) AS passed_rows,
       checked_rows - passed_rows AS failed_rows,
       if(action = 'drop', failed_rows, 0) AS dropped_rows
FROM (VALUES
    ('public_entities', 'entity_id', 'drop'),
    ('performance_indicators', 'indicator_id', 'drop'),
    ('performance_measurements', 'measurement_id', 'drop'),
    ('performance_measurements', 'measurement_date', 'warn'),
    ('beneficiary_satisfaction', 'survey_id', 'drop'),
    ('beneficiary_satisfaction', 'survey_date', 'warn'),
    ('training_programs', 'training_id', 'drop'),
    ('training_programs', 'start_date', 'warn')
) AS rules (source_table, checked, action)
LEFT JOIN ${raw_keys} USING (source_table)
GROUP BY source_table, checked, action
