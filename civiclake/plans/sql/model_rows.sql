-- Every row of the fifteen tables: its own id, its main measure and, in a fact, its entity.
SELECT 'public_entities' AS table_name, entity_id AS id, NULL::DOUBLE AS measure,
       NULL::VARCHAR AS entity_id
FROM public_entities
UNION ALL SELECT 'clean_public_entities', entity_id, NULL, NULL FROM ${cleaned_entities}
UNION ALL SELECT 'dim_public_entities', entity_id, NULL, NULL FROM ${dim_public_entities}
UNION ALL SELECT 'performance_indicators', indicator_id, target_value_2024, NULL
FROM performance_indicators
UNION ALL SELECT 'clean_performance_indicators', indicator_id, target_value_2024, NULL
FROM ${cleaned_indicators}
UNION ALL SELECT 'dim_performance_indicators', indicator_id, target_value_2024, NULL
FROM ${dim_performance_indicators}
UNION ALL SELECT 'performance_measurements', measurement_id, actual_value, NULL
FROM performance_measurements
UNION ALL SELECT 'clean_performance_measurements', measurement_id, actual_value, NULL
FROM ${cleaned_measurements}
UNION ALL SELECT 'fact_performance_measurements', measurement_id, actual_value, entity_id
FROM ${fact_performance_measurements}
UNION ALL SELECT 'beneficiary_satisfaction', survey_id, overall_satisfaction_score, NULL
FROM beneficiary_satisfaction
UNION ALL SELECT 'clean_beneficiary_satisfaction', survey_id, overall_satisfaction_score, NULL
FROM ${cleaned_surveys}
UNION ALL SELECT 'fact_beneficiary_satisfaction', survey_id, overall_satisfaction_score, entity_id
FROM ${fact_beneficiary_satisfaction}
UNION ALL SELECT 'training_programs', training_id, cost_per_participant, NULL
FROM training_programs
UNION ALL SELECT 'clean_training_programs', training_id, cost_per_participant, NULL
FROM ${cleaned_courses}
UNION ALL SELECT 'fact_training_programs', training_id, cost_per_participant, entity_id
FROM ${fact_training_programs}
