SELECT * EXCLUDE (_ingest_timestamp)
FROM ${entity_per_load}
QUALIFY _ingest_timestamp = max(_ingest_timestamp) OVER (PARTITION BY entity_id)
