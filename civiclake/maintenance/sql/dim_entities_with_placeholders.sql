WITH facts AS (
    SELECT entity_id, _ingest_ts FROM performance_measurements WHERE measurement_id NOTNULL
    UNION ALL SELECT entity_id, _ingest_ts FROM beneficiary_satisfaction WHERE survey_id NOTNULL
    UNION ALL SELECT entity_id, _ingest_ts FROM training_programs WHERE training_id NOTNULL
), members AS (
    SELECT *, false AS is_placeholder FROM ${dim_public_entities}
    UNION ALL BY NAME
    SELECT DISTINCT entity_id, true AS is_placeholder
    FROM facts ANTI JOIN public_entities USING (entity_id) WHERE entity_id NOTNULL
)
SELECT members.*, count(_ingest_ts) AS fact_rows, min(_ingest_ts) AS first_referenced
FROM members LEFT JOIN facts USING (entity_id)
GROUP BY ALL
