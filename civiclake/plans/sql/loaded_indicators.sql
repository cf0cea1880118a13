SELECT r.indicator_id, r.indicator_code, r.indicator_name_en, r.category, r.subcategory, r.unit,
       r.measurement_frequency, TRY_CAST(r.target_value_2024 AS DOUBLE) AS target_value_2024,
       r.baseline_value_2023, r.status, r.entity_id, r.vision_2030_program, _ingest_ts, _source_file
FROM ${loaded_records}
WHERE source_name = 'performance_indicators'
