WITH facts (fact_table, dimension_table, key, day, loaded_at) AS (
    SELECT 'fact_performance_measurements', 'dim_performance_indicators',
        indicator_id, measurement_date, _ingest_ts
    FROM performance_measurements WHERE measurement_id NOTNULL
    UNION ALL
    SELECT 'fact_performance_measurements', 'dim_public_entities',
        entity_id, measurement_date, _ingest_ts
    FROM performance_measurements WHERE measurement_id NOTNULL
    UNION ALL
    SELECT 'fact_beneficiary_satisfaction', 'dim_public_entities', entity_id, survey_date, _ingest_ts
    FROM beneficiary_satisfaction WHERE survey_id NOTNULL
    UNION ALL
    SELECT 'fact_training_programs', 'dim_public_entities', entity_id, start_date, _ingest_ts
    FROM training_programs WHERE training_id NOTNULL
), known (dimension_table, key, known_since) AS (
    SELECT 'dim_public_entities', entity_id, min(_ingest_ts) FROM public_entities GROUP BY ALL
    UNION ALL
    SELECT 'dim_performance_indicators', indicator_id, min(_ingest_ts)
    FROM performance_indicators GROUP BY ALL
)
SELECT fact_table, dimension_table, strftime(day, '%Y-%m') AS yyyymm,
    count(*) AS row_count,
    count(*) FILTER (key IS NULL) AS null_keys,
    count(key) - count(known_since) AS unknown_keys,
    count(*) FILTER (loaded_at < known_since) AS early_rows,
    count(known_since) / count(*) AS matched_share
FROM facts LEFT JOIN known USING (dimension_table, key)
GROUP BY ALL
