WITH uses AS (
    SELECT source_table, 'entity_id' AS column_name, entity_id AS key_value
    FROM ${raw_keys} WHERE id IS NOT NULL AND source_table <> 'public_entities'
    UNION ALL SELECT 'performance_measurements', 'indicator_id', indicator_id
    FROM performance_measurements WHERE measurement_id IS NOT NULL
), known AS (
    SELECT id_column, id FROM ${raw_keys} WHERE NOT is_event
), counted AS (
    SELECT *, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY source_table, column_name) AS row_share
    FROM uses
    GROUP BY source_table, column_name, key_value
)
SELECT *, (SELECT min(id) FROM known
           WHERE id_column = column_name AND lower(trim(id, ' ')) = lower(trim(key_value, ' '))
          ) AS suggested_key
FROM counted
WHERE NOT EXISTS (FROM known WHERE id_column = column_name AND id = key_value)
