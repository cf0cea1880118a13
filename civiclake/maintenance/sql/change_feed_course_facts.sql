WITH earlier AS (
    SELECT entity_id, * EXCLUDE (entity_id)
    FROM ${silver_training_programs}
    LEFT JOIN ${entities_before_2025} USING (entity_id)
), later AS ${fact_training_programs}
SELECT 'delete' AS _change_type, count(*) AS _copies, *
FROM (FROM earlier EXCEPT ALL FROM later) GROUP BY ALL
UNION ALL
SELECT 'insert', count(*), * FROM (FROM later EXCEPT ALL FROM earlier) GROUP BY ALL
