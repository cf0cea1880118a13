SELECT * EXCLUDE (_ingest_ts, _source_file), min(_ingest_ts) AS first_ingest_ts
FROM training_programs
WHERE training_id IS NOT NULL
GROUP BY ALL
