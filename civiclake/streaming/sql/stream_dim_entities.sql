SELECT *
FROM ${dim_public_entities}
JOIN (SELECT entity_id, max(_ingest_ts) AS _ingest_timestamp, count(*) AS rows_seen
      FROM public_entities GROUP BY ALL) USING (entity_id)
