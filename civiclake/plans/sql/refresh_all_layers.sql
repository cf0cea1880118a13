WITH public_entities AS ${loaded_entities},
     performance_indicators AS ${loaded_indicators},
     performance_measurements AS ${loaded_measurements},
     beneficiary_satisfaction AS ${loaded_surveys},
     training_programs AS ${loaded_courses}
SELECT layer, table_name,
       count(r.table_name) AS row_count,
       count(DISTINCT id) AS key_count,
       sum(measure) FILTER (isfinite(measure)) AS measure_sum,
       CASE WHEN table_name LIKE 'fact%' THEN count(r.table_name) - count(e.entity_id)
       END AS orphan_rows
FROM ${model_tables}
LEFT JOIN ${model_rows} AS r USING (table_name)
LEFT JOIN ${dim_public_entities} AS e USING (entity_id)
GROUP BY layer, table_name
