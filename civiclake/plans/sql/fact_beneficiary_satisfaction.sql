SELECT entity_id, * EXCLUDE (entity_id)
FROM ${silver_beneficiary_satisfaction}
LEFT JOIN ${dim_public_entities} USING (entity_id)
