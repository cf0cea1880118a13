WITH contacts AS (
    SELECT *, survey_date - lag(survey_date)
                  OVER (PARTITION BY beneficiary_id, entity_id ORDER BY survey_date) AS gap
    FROM ${cleaned_surveys}
    WHERE beneficiary_id IS NOT NULL AND entity_id IS NOT NULL AND survey_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 14)
                  OVER (PARTITION BY beneficiary_id, entity_id ORDER BY survey_date) AS episode
    FROM contacts
)
SELECT beneficiary_id::BIGINT AS beneficiary_id, entity_id,
       min(survey_date) AS first_date, max(survey_date) AS last_date,
       count(DISTINCT survey_id) AS surveys, min(overall_satisfaction_score) AS lowest_score
FROM numbered
GROUP BY beneficiary_id, entity_id, episode
HAVING surveys >= 2
