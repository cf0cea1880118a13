WITH labels AS (
    SELECT 'public_entities' AS source_table, name, value
    FROM (UNPIVOT ${cleaned_entities} ON sector, entity_category, entity_status, region)
    UNION ALL SELECT 'performance_indicators', name, value
    FROM (UNPIVOT ${cleaned_indicators}
          ON indicator_category, measurement_frequency, vision_2030_program)
    UNION ALL SELECT 'performance_measurements', name, value
    FROM (UNPIVOT ${cleaned_measurements} ON status, data_source)
    UNION ALL SELECT 'beneficiary_satisfaction', name, value
    FROM (UNPIVOT ${cleaned_surveys} ON beneficiary_type, service_category, response_channel)
    UNION ALL SELECT 'training_programs', name, value
    FROM (UNPIVOT ${cleaned_courses}
          ON training_type, delivery_method, training_category, training_status)
)
SELECT *, first_value(label) OVER alike AS usual_label,
          first_value(row_count) OVER alike AS usual_rows
FROM (SELECT source_table, name AS column_name, value AS label, count(*) AS row_count
      FROM labels GROUP BY ALL)
WINDOW alike AS (
    PARTITION BY source_table, column_name, lower(trim(regexp_replace(label, '[\s\pZ]+', ' ', 'g')))
    ORDER BY row_count DESC, label)
QUALIFY label <> usual_label
