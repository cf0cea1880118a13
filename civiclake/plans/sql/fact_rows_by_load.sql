SELECT fact_table, sector, yyyymm, _ingest_timestamp
FROM (
    SELECT 'fact_performance_measurements' AS fact_table, entity_id, yyyymm, _ingest_timestamp
    FROM ${cleaned_measurements}
    UNION ALL SELECT 'fact_beneficiary_satisfaction', entity_id, yyyymm, _ingest_timestamp
    FROM ${cleaned_surveys}
    UNION ALL SELECT 'fact_training_programs', entity_id, yyyymm, _ingest_timestamp
    FROM ${cleaned_courses}
)
LEFT JOIN ${dim_public_entities} USING (entity_id)
