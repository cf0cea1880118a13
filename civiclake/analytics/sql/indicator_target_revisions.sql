WITH targets AS (
    SELECT indicator_id, _ingest_timestamp AS loaded_at, owner_entity_id,
        IF(isfinite(target_value_2024), target_value_2024, NULL) AS target
    FROM ${indicator_per_load}
)
SELECT b.indicator_id, b.loaded_at AS revised_at, b.owner_entity_id,
    a.target AS old_target, b.target AS new_target,
    CASE WHEN b.target > a.target THEN 'raised' WHEN b.target < a.target THEN 'lowered'
        WHEN b.target NOTNULL THEN 'set' ELSE 'removed' END AS revision,
    b.loaded_at >= TIMESTAMP '2025-01-01' AS in_hindsight
FROM (SELECT *, rank() OVER (PARTITION BY indicator_id ORDER BY loaded_at) AS n FROM targets) a
JOIN (SELECT *, rank() OVER (PARTITION BY indicator_id ORDER BY loaded_at) AS n FROM targets) b
    ON b.indicator_id = a.indicator_id AND b.n = a.n + 1
WHERE a.target IS DISTINCT FROM b.target
