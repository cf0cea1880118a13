SELECT r.training_id, r.entity_id, r.training_name_en, r.training_type, r.delivery_method,
       dates.start_date, dates.end_date, r.duration_hours, r.instructor_name, r.trainer_organization,
       TRY_CAST(integers.number_of_participants AS INT) AS number_of_participants,
       TRY_CAST(integers.number_completed AS INT) AS number_completed,
       TRY_CAST(r.cost_per_participant AS DOUBLE) AS cost_per_participant,
       TRY_CAST(r.overall_rating AS DOUBLE) AS overall_rating,
       r.category, r.topic_area, r.status, r.location, _ingest_ts, _source_file
FROM ${loaded_records}
WHERE source_name = 'training_programs'
