SELECT training_id, entity_id,
       trim(training_name_en, ' ') AS training_name_en,
       trim(training_type, ' ') AS training_type,
       trim(delivery_method, ' ') AS delivery_method,
       start_date, end_date,
       TRY_CAST(duration_hours AS DOUBLE) AS duration_hours,
       trim(instructor_name, ' ') AS instructor_name,
       trim(trainer_organization, ' ') AS trainer_organization,
       number_of_participants::DOUBLE AS participants,
       number_completed::DOUBLE AS completed,
       cost_per_participant, overall_rating,
       trim(category, ' ') AS training_category,
       trim(topic_area, ' ') AS topic_area,
       trim(status, ' ') AS training_status,
       trim(location, ' ') AS location,
       (end_date - start_date + 1)::INT AS training_days,
       CASE WHEN participants > 0 THEN completed / participants END AS completion_rate,
       participants * cost_per_participant AS total_training_cost,
       year(start_date)::INT AS year,
       month(start_date)::INT AS month,
       strftime(start_date, '%Y-%m') AS yyyymm,
       _ingest_ts AS _ingest_timestamp,
       _source_file
FROM training_programs
WHERE training_id IS NOT NULL
