SELECT *
FROM ${dim_performance_indicators}
JOIN (SELECT indicator_id, max(_ingest_ts) AS _ingest_timestamp, min(_ingest_ts) AS first_ingest_ts
      FROM performance_indicators GROUP BY ALL) USING (indicator_id)
