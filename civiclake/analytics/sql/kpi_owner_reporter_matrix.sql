SELECT o.sector AS owner_sector, f.sector AS reporter_sector,
       count(*) AS measurements,
       count(DISTINCT indicator_id) AS indicators,
       count(*) FILTER (f.entity_id = owner_entity_id) AS self_reported,
       avg(on_target_flag::INT) AS on_target_share
FROM ${fact_performance_measurements} AS f
LEFT JOIN ${dim_public_entities} AS o ON o.entity_id = owner_entity_id
GROUP BY owner_sector, reporter_sector
