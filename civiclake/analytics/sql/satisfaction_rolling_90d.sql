WITH scores AS ${dated_scores}
SELECT entity_id, day AS survey_date,
       count(*) FILTER (scores.survey_date = day) AS day_surveys,
       count(*) AS rolling_surveys, avg(score) AS rolling_mean
FROM (SELECT DISTINCT entity_id, survey_date AS day FROM scores)
JOIN scores USING (entity_id)
WHERE scores.survey_date BETWEEN day - 89 AND day
GROUP BY entity_id, day
