WITH ids AS (
    SELECT 'dim_' AS kind, 'public_entities' AS feed, entity_id AS id, _ingest_ts
    FROM public_entities
    UNION ALL SELECT 'dim_', 'performance_indicators', indicator_id, _ingest_ts
    FROM performance_indicators
    UNION ALL SELECT 'fact_', 'performance_measurements', measurement_id, _ingest_ts
    FROM performance_measurements
    UNION ALL SELECT 'fact_', 'beneficiary_satisfaction', survey_id, _ingest_ts
    FROM beneficiary_satisfaction
    UNION ALL SELECT 'fact_', 'training_programs', training_id, _ingest_ts
    FROM training_programs
), table_rows AS (
    SELECT 'clean_' || feed AS table_name, id, _ingest_ts FROM ids
    UNION ALL SELECT kind || feed, id, _ingest_ts FROM ids WHERE kind = 'fact_'
    UNION ALL SELECT kind || feed, id, min(_ingest_ts) FROM ids WHERE kind = 'dim_' GROUP BY ALL
), sizes AS (
    SELECT table_name, count(id) FILTER (_ingest_ts < '2025-01-01') AS early, count(id) AS whole
    FROM ${model_tables}
    LEFT JOIN table_rows USING (table_name)
    WHERE layer <> 'bronze'
    GROUP BY ALL
)
SELECT 'first' AS phase, table_name, early AS row_count FROM sizes
UNION ALL SELECT 'stopped', table_name, if(table_name LIKE 'fact%', early, whole) FROM sizes
UNION ALL SELECT 'resumed', table_name, whole FROM sizes
