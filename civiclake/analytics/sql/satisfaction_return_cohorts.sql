WITH answers AS (
    SELECT *, date_trunc('month', min(survey_date) OVER (PARTITION BY beneficiary_id)) AS since
    FROM ${cleaned_surveys}
    WHERE beneficiary_id IS NOT NULL AND survey_date IS NOT NULL
), cohorts AS (
    SELECT since, count(DISTINCT beneficiary_id) AS cohort_size FROM answers GROUP BY since
)
SELECT strftime(since, '%Y-%m') AS cohort,
       date_diff('month', since, survey_date)::INT AS months_since,
       count(DISTINCT beneficiary_id) AS active, cohort_size,
       active / cohort_size AS return_share,
       avg(overall_satisfaction_score) AS mean_satisfaction
FROM answers
JOIN cohorts USING (since)
GROUP BY cohort, months_since, cohort_size
