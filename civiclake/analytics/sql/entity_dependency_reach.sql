WITH RECURSIVE nodes AS ${dim_public_entities}, links AS (
    SELECT DISTINCT owner_entity_id AS owner, entity_id
    FROM ${fact_performance_measurements}
    WHERE owner_entity_id IN (SELECT entity_id FROM nodes)
), reach (entity_id, hops, nearest_closed_id) USING KEY (entity_id) AS (
    SELECT entity_id, 0, entity_id FROM nodes WHERE lower(entity_status) IN ('inactive', 'merged')
    UNION ALL
    SELECT owner, min(hops) + 1, min(nearest_closed_id)
    FROM reach
    JOIN links USING (entity_id)
    WHERE owner NOT IN (SELECT entity_id FROM recurring.reach)
    GROUP BY owner
)
SELECT * FROM reach
