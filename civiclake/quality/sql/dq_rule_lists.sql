WITH rules (table_name, rule_name, action) AS (VALUES
    ('clean_public_entities', 'entity_id_not_null', 'drop'),
    ('clean_performance_indicators', 'indicator_id_not_null', 'drop'),
    ('clean_performance_measurements', 'measurement_id_not_null', 'drop'),
    ('clean_performance_measurements', 'measurement_date_not_null', 'warn'),
    ('clean_performance_measurements', 'variance_plausible', 'warn'),
    ('clean_beneficiary_satisfaction', 'survey_id_not_null', 'drop'),
    ('clean_beneficiary_satisfaction', 'survey_date_not_null', 'warn'),
    ('clean_beneficiary_satisfaction', 'recommendation_known', 'warn'),
    ('clean_training_programs', 'training_id_not_null', 'drop'),
    ('clean_training_programs', 'start_date_not_null', 'warn'),
    ('clean_training_programs', 'completion_rate_in_range', 'drop'),
    ('clean_training_programs', 'training_days_positive', 'drop')
), checked (table_name, passed) AS (
    SELECT 'clean_public_entities', [if(entity_id NOTNULL, 'entity_id_not_null', '')]
    FROM public_entities
    UNION ALL SELECT 'clean_performance_indicators',
        [if(indicator_id NOTNULL, 'indicator_id_not_null', '')]
    FROM performance_indicators
    UNION ALL SELECT 'clean_performance_measurements', [
        if(measurement_id NOTNULL, 'measurement_id_not_null', ''),
        if(measurement_date NOTNULL, 'measurement_date_not_null', ''),
        if(coalesce(
            (actual_value - target_value) / nullif(target_value, 0) * 100,
            TRY_CAST(variance_percentage AS DOUBLE)
        ) BETWEEN -100 AND 100, 'variance_plausible', '')]
    FROM performance_measurements
    UNION ALL SELECT 'clean_beneficiary_satisfaction', [
        if(survey_id NOTNULL, 'survey_id_not_null', ''),
        if(survey_date NOTNULL, 'survey_date_not_null', ''),
        if(lower(trim(would_recommend, ' ')) IN ('yes', 'y', 'true', '1', 'no', 'n', 'false', '0'),
            'recommendation_known', '')]
    FROM beneficiary_satisfaction
    UNION ALL SELECT 'clean_training_programs', [
        if(training_id NOTNULL, 'training_id_not_null', ''),
        if(start_date NOTNULL, 'start_date_not_null', ''),
        if(number_of_participants > 0 AND number_completed NOT BETWEEN 0 AND number_of_participants,
            '', 'completion_rate_in_range'),
        if(end_date >= start_date, 'training_days_positive', '')]
    FROM training_programs
), needed AS (
    SELECT table_name, list(rule_name) AS to_stay FROM rules WHERE action = 'drop' GROUP BY ALL
), judged AS (
    SELECT table_name, rule_name, action, NOT list_contains(passed, rule_name) AS failed,
        list_has_all(passed, to_stay) AS kept
    FROM rules JOIN needed USING (table_name) LEFT JOIN checked USING (table_name)
)
SELECT table_name, rule_name, action, count(kept) AS checked_rows,
    count(*) FILTER (failed) AS failed_rows,
    count(*) FILTER (failed AND kept) AS failed_kept,
    count(*) FILTER (failed AND NOT kept) AS failed_quarantined,
    count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (NOT kept) AS quarantined_rows
FROM judged GROUP BY ALL
