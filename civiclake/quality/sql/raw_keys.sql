-- What all five raw tables have in common; master data has no business date.
SELECT 'public_entities' AS source_table, 'entity_id' AS id_column, entity_id AS id,
       false AS is_event, NULL::DATE AS day, entity_id, _source_file, _ingest_ts
FROM public_entities
UNION ALL SELECT 'performance_indicators', 'indicator_id', indicator_id,
       false, NULL, entity_id, _source_file, _ingest_ts
FROM performance_indicators
UNION ALL SELECT 'performance_measurements', 'measurement_id', measurement_id,
       true, measurement_date, entity_id, _source_file, _ingest_ts
FROM performance_measurements
UNION ALL SELECT 'beneficiary_satisfaction', 'survey_id', survey_id,
       true, survey_date, entity_id, _source_file, _ingest_ts
FROM beneficiary_satisfaction
UNION ALL SELECT 'training_programs', 'training_id', training_id,
       true, start_date, entity_id, _source_file, _ingest_ts
FROM training_programs
