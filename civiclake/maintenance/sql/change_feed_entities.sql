WITH earlier AS (FROM ${entities_before_2025} WHERE entity_status = 'Active'),
     later AS (FROM ${dim_public_entities} WHERE entity_status = 'Active')
SELECT entity_id,
       if(entity_id IN (SELECT entity_id FROM later), 'update_preimage', 'delete') AS _change_type,
       * EXCLUDE (entity_id)
FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT entity_id,
       if(entity_id IN (SELECT entity_id FROM earlier), 'update_postimage', 'insert'),
       * EXCLUDE (entity_id)
FROM (FROM later EXCEPT FROM earlier)
