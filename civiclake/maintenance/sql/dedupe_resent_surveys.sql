SELECT * EXCLUDE (_ingest_ts, _source_file), min(_ingest_ts) AS first_ingest_ts, count(*) AS copies
FROM beneficiary_satisfaction
WHERE survey_id IS NOT NULL
GROUP BY ALL
