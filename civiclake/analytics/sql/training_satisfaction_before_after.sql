WITH courses AS (
    SELECT DISTINCT training_id, entity_id, start_date, end_date
    FROM ${cleaned_courses}
    WHERE entity_id IS NOT NULL AND end_date >= start_date AND lower(training_status) = 'completed'
)
SELECT training_id, entity_id, start_date, end_date,
       count(*) FILTER (start_date - survey_date BETWEEN 1 AND 60) AS before_surveys,
       avg(score) FILTER (start_date - survey_date BETWEEN 1 AND 60) AS before_mean,
       count(*) FILTER (survey_date - end_date BETWEEN 1 AND 60) AS after_surveys,
       avg(score) FILTER (survey_date - end_date BETWEEN 1 AND 60) AS after_mean
FROM courses
LEFT JOIN ${dated_scores} USING (entity_id)
GROUP BY training_id, entity_id, start_date, end_date
