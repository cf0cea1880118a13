SELECT * EXCLUDE (_ingest_timestamp)
FROM ${entity_per_load}
WHERE _ingest_timestamp < '2025-01-01'
QUALIFY _ingest_timestamp = max(_ingest_timestamp) OVER (PARTITION BY entity_id)
