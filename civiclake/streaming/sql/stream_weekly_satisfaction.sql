SELECT entity_id, date_trunc('week', survey_date)::DATE AS week_start,
       count(*) FILTER (NOT late) AS surveys,
       count(*) FILTER (late) AS late_surveys,
       avg(overall_satisfaction_score) FILTER (NOT late) AS mean_satisfaction
FROM (SELECT *, _ingest_timestamp::DATE - survey_date > 30 AS late FROM ${cleaned_surveys})
WHERE entity_id IS NOT NULL AND survey_date IS NOT NULL
GROUP BY entity_id, week_start
