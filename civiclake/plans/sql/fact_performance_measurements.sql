SELECT entity_id, indicator_id, * EXCLUDE (entity_id, indicator_id)
FROM ${silver_performance_measurements}
LEFT JOIN ${dim_performance_indicators} USING (indicator_id)
LEFT JOIN ${dim_public_entities} USING (entity_id)
