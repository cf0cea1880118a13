SELECT * EXCLUDE (_ingest_timestamp, _source_file)
FROM ${indicator_per_load}
QUALIFY _ingest_timestamp = max(_ingest_timestamp) OVER (PARTITION BY indicator_id)
