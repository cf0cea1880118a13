SELECT survey_id, entity_id, survey_date,
       beneficiary_id::VARCHAR AS beneficiary_id,
       trim(beneficiary_type, ' ') AS beneficiary_type,
       trim(service_category, ' ') AS service_category,
       CASE WHEN isnan(COLUMNS('_score$')) OR COLUMNS('_score$') > 10 THEN 10
            WHEN COLUMNS('_score$') < 0 THEN 0
            ELSE COLUMNS('_score$') END,
       CASE WHEN lower(trim(would_recommend, ' ')) IN ('yes', 'y', 'true', '1') THEN true
            WHEN lower(trim(would_recommend, ' ')) IN ('no', 'n', 'false', '0') THEN false
       END AS would_recommend_flag,
       trim(additional_comments, ' ') AS additional_comments,
       trim(response_channel, ' ') AS response_channel,
       trim(survey_type, ' ') AS survey_type,
       year(survey_date)::INT AS year,
       month(survey_date)::INT AS month,
       strftime(survey_date, '%Y-%m') AS yyyymm,
       _ingest_ts AS _ingest_timestamp,
       _source_file
FROM beneficiary_satisfaction
WHERE survey_id IS NOT NULL
