SELECT *
FROM (
    SELECT 'performance_measurements' AS source_table, measurement_id AS record_id,
           unnest([if(verified_date < measurement_date, 'verified_before_measured', NULL),
                   if(target_value = 0, 'zero_target', NULL),
                   if(NOT isfinite(actual_value), 'actual_not_finite', NULL)]) AS rule_name,
           entity_id, _source_file
    FROM performance_measurements
    UNION ALL
    SELECT 'beneficiary_satisfaction', survey_id, 'score_out_of_range', entity_id, _source_file
    FROM (SELECT *, [*COLUMNS('_score$')] AS scores FROM beneficiary_satisfaction)
    WHERE list_min(scores) < 0 OR list_max(scores) > 10
    UNION ALL
    SELECT 'training_programs', training_id,
           unnest([if(end_date < start_date, 'ends_before_start', NULL),
                   if(number_of_participants <= 0, 'no_participants', NULL),
                   if(number_completed > number_of_participants,
                      'completed_over_participants', NULL),
                   if(cost_per_participant < 0, 'negative_cost', NULL)]),
           entity_id, _source_file
    FROM training_programs
)
WHERE record_id IS NOT NULL AND rule_name IS NOT NULL
