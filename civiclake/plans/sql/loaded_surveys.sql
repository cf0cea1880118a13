SELECT r.survey_id, r.entity_id, dates.survey_date, integers.beneficiary_id, r.beneficiary_type,
       r.service_category,
       TRY_CAST(r.overall_satisfaction_score AS DOUBLE) AS overall_satisfaction_score,
       TRY_CAST(r.service_quality_score AS DOUBLE) AS service_quality_score,
       TRY_CAST(r.ease_of_access_score AS DOUBLE) AS ease_of_access_score,
       TRY_CAST(r.response_time_score AS DOUBLE) AS response_time_score,
       TRY_CAST(r.communication_score AS DOUBLE) AS communication_score,
       TRY_CAST(r.digital_experience_score AS DOUBLE) AS digital_experience_score,
       r.would_recommend, r.additional_comments, r.response_channel, r.survey_type,
       _ingest_ts, _source_file
FROM ${loaded_records}
WHERE source_name = 'beneficiary_satisfaction'
