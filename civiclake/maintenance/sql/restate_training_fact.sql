SELECT training_id, entity_id,
       if(earlier.entity_id IS NULL, 'late_entity', 'changed') AS reason,
       earlier.sector AS old_sector, later.sector AS new_sector,
       earlier.region AS old_region, later.region AS new_region,
       total_training_cost
FROM ${cleaned_courses}
JOIN ${dim_public_entities} AS later USING (entity_id)
LEFT JOIN ${entities_before_2025} AS earlier USING (entity_id)
WHERE earlier.entity_id IS NULL
   OR earlier.sector IS DISTINCT FROM later.sector
   OR earlier.region IS DISTINCT FROM later.region
