WITH cells AS (
    SELECT 'public_entities' AS source_table, entity_id AS record_id, _ingest_timestamp, name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ${silver_public_entities})
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (entity_id, _ingest_timestamp))))
    UNION ALL
    SELECT 'performance_indicators', indicator_id, _ingest_timestamp, name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ${silver_performance_indicators})
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (indicator_id, _ingest_timestamp))))
), last_load AS (
    SELECT source_table, record_id, _ingest_timestamp::TIMESTAMP AS loaded_at, name,
           count(*) AS tied_rows, count(DISTINCT [value]) AS variants
    FROM cells
    GROUP BY source_table, record_id, loaded_at, name
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_table, record_id)
)
SELECT source_table, record_id, loaded_at, tied_rows,
       string_agg(name, ',' ORDER BY name) AS disputed_columns
FROM last_load
WHERE variants > 1
GROUP BY source_table, record_id, loaded_at, tied_rows
