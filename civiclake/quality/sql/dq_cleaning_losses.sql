WITH texts AS (
    SELECT 'baseline_value_2023' AS column_name, baseline_value_2023 AS text
    FROM performance_indicators WHERE indicator_id IS NOT NULL
    UNION ALL SELECT 'variance_percentage', variance_percentage
    FROM performance_measurements WHERE measurement_id IS NOT NULL
    UNION ALL SELECT 'duration_hours', duration_hours
    FROM training_programs WHERE training_id IS NOT NULL
), checked AS (
    SELECT column_name, text IS NULL AS was_null, TRY_CAST(text AS DOUBLE) IS NULL AS is_null,
           NULL::DOUBLE AS score
    FROM texts
    UNION ALL
    SELECT 'would_recommend', would_recommend IS NULL,
           NOT regexp_full_match(lower(would_recommend), ' *(yes|y|true|1|no|n|false|0) *'), NULL
    FROM beneficiary_satisfaction WHERE survey_id IS NOT NULL
    UNION ALL
    SELECT column_name, score IS NULL, false, score
    FROM beneficiary_satisfaction UNPIVOT INCLUDE NULLS (score FOR column_name IN (COLUMNS('_score$')))
    WHERE survey_id IS NOT NULL
), listed AS (
    SELECT 'beneficiary_satisfaction' AS source_table, column_name
    FROM (DESCRIBE beneficiary_satisfaction)
    WHERE column_name LIKE '%_score' OR column_name = 'would_recommend'
    UNION ALL VALUES ('performance_indicators', 'baseline_value_2023'),
                     ('performance_measurements', 'variance_percentage'),
                     ('training_programs', 'duration_hours')
)
SELECT source_table, column_name,
       count(was_null) AS checked_rows,
       count(*) FILTER (was_null) AS null_before,
       count(*) FILTER (is_null AND NOT was_null) AS made_null,
       count(*) FILTER (score < 0) AS raised,
       count(*) FILTER (score > 10 OR isnan(score)) AS lowered
FROM listed
LEFT JOIN checked USING (column_name)
GROUP BY source_table, column_name
