SELECT * EXCLUDE (_ingest_ts) FROM ${loaded_indicators}
