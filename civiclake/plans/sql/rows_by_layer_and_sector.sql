WITH all_rows (source_table, entity_id, in_bronze, in_silver, in_gold) AS (
    SELECT 'public_entities', entity_id, true, entity_id NOTNULL, false FROM public_entities
    UNION ALL SELECT 'public_entities', entity_id, false, false, true FROM ${dim_public_entities}
    UNION ALL SELECT 'performance_indicators', entity_id, true, indicator_id NOTNULL, false
    FROM performance_indicators
    UNION ALL SELECT 'performance_indicators', owner_entity_id, false, false, true
    FROM ${dim_performance_indicators}
    UNION ALL SELECT 'performance_measurements', entity_id, true, measurement_id NOTNULL,
        measurement_id NOTNULL
    FROM performance_measurements
    UNION ALL SELECT 'beneficiary_satisfaction', entity_id, true, survey_id NOTNULL,
        survey_id NOTNULL
    FROM beneficiary_satisfaction
    UNION ALL SELECT 'training_programs', entity_id, true, training_id NOTNULL, training_id NOTNULL
    FROM training_programs
)
SELECT source_table, sector, count(*) FILTER (in_bronze) AS bronze_rows,
    count(*) FILTER (in_silver) AS silver_rows, count(*) FILTER (in_gold) AS gold_rows
FROM all_rows LEFT JOIN ${dim_public_entities} USING (entity_id)
GROUP BY ALL
