SELECT entity_id, survey_date, overall_satisfaction_score AS score
FROM ${cleaned_surveys}
WHERE entity_id IS NOT NULL AND survey_date IS NOT NULL AND score IS NOT NULL
