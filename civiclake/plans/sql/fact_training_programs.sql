SELECT entity_id, * EXCLUDE (entity_id)
FROM ${silver_training_programs}
LEFT JOIN ${dim_public_entities} USING (entity_id)
