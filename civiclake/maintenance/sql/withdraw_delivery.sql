WITH entities AS (FROM public_entities UNION ALL BY NAME ${loaded_entities}),
    indicators AS (FROM performance_indicators UNION ALL BY NAME ${loaded_indicators}),
    measurements AS (FROM performance_measurements UNION ALL BY NAME ${loaded_measurements}),
    surveys AS (FROM beneficiary_satisfaction UNION ALL BY NAME ${loaded_surveys}),
    courses AS (FROM training_programs UNION ALL BY NAME ${loaded_courses}),
    withdrawn AS (SELECT TIMESTAMP '3000-01-01' + to_days(2)),
    reverted_entities AS (
        FROM (WITH public_entities AS (FROM entities) FROM ${dim_public_entities})
        EXCEPT FROM (
            WITH public_entities AS (FROM entities WHERE _ingest_ts <> (FROM withdrawn))
            FROM ${dim_public_entities} RIGHT JOIN (SELECT entity_id FROM entities) USING (entity_id)
        )
    ),
    reverted_indicators AS (
        FROM (WITH performance_indicators AS (FROM indicators) FROM ${dim_performance_indicators})
        EXCEPT FROM (
            WITH performance_indicators AS (FROM indicators WHERE _ingest_ts <> (FROM withdrawn))
            FROM ${dim_performance_indicators}
            RIGHT JOIN (SELECT indicator_id FROM indicators) USING (indicator_id)
        )
    ),
    raw_rows (kind, feed, id, entity_id, indicator_id, _ingest_ts) AS (
        SELECT 'dim_', 'public_entities', entity_id, entity_id, NULL, _ingest_ts FROM entities
        UNION ALL SELECT 'dim_', 'performance_indicators', indicator_id, NULL, indicator_id,
            _ingest_ts
        FROM indicators
        UNION ALL SELECT 'fact_', 'performance_measurements', measurement_id, entity_id,
            indicator_id, _ingest_ts
        FROM measurements
        UNION ALL SELECT 'fact_', 'beneficiary_satisfaction', survey_id, entity_id, NULL, _ingest_ts
        FROM surveys
        UNION ALL SELECT 'fact_', 'training_programs', training_id, entity_id, NULL, _ingest_ts
        FROM courses
    ),
    judged AS (
        SELECT *, _ingest_ts <> (FROM withdrawn) AS stays,
            entity_id IN (SELECT entity_id FROM reverted_entities)
            OR indicator_id IN (SELECT indicator_id FROM reverted_indicators) AS reverts
        FROM raw_rows
    ),
    stored AS (
        SELECT feed AS table_name, stays, false AS reverts FROM judged
        UNION ALL SELECT 'clean_' || feed, stays, false FROM judged WHERE id NOTNULL
        UNION ALL SELECT kind || feed, stays, reverts
        FROM judged WHERE id NOTNULL AND kind = 'fact_'
        UNION ALL SELECT kind || feed, bool_or(stays), bool_or(reverts)
        FROM judged WHERE id NOTNULL AND kind = 'dim_' GROUP BY kind, feed, id
    )
SELECT layer, table_name, count(stays) AS rows_before, count(*) FILTER (stays) AS rows_after,
    count(*) FILTER (stays AND reverts) AS reverted_rows
FROM ${model_tables} LEFT JOIN stored USING (table_name)
GROUP BY ALL
