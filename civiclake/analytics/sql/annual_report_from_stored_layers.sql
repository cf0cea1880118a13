WITH facts AS (
    SELECT year, region, entity_category, entity_id, 'on_target' AS measure,
        on_target_flag::INT::DOUBLE AS value
    FROM ${fact_performance_measurements}
    UNION ALL
    SELECT year, region, entity_category, entity_id, 'satisfaction', overall_satisfaction_score
    FROM ${fact_beneficiary_satisfaction}
    UNION ALL
    SELECT year, region, entity_category, entity_id, 'completion', completion_rate
    FROM ${fact_training_programs}
), weighted AS (
    SELECT *, count(entity_id) OVER (
        PARTITION BY year, region, entity_category, measure, entity_id
    ) AS rows_of_entity
    FROM facts WHERE year NOTNULL AND value NOTNULL
)
SELECT year, region, entity_category, measure, count(*) AS row_count, avg(value) AS mean_value,
    count(DISTINCT entity_id) AS entities,
    sum(value / nullif(rows_of_entity, 0)) / entities AS entity_mean
FROM weighted GROUP BY year, region, entity_category, measure
