SELECT r.measurement_id, r.indicator_id, r.entity_id, dates.measurement_date, r.measurement_period,
       TRY_CAST(r.actual_value AS DOUBLE) AS actual_value,
       TRY_CAST(r.target_value AS DOUBLE) AS target_value,
       TRY_CAST(r.baseline_value AS DOUBLE) AS baseline_value,
       r.variance_percentage, r.status, r.performance_level, r.trend, r.data_source,
       dates.verified_date, r.verified_by, r.notes, _ingest_ts, _source_file
FROM ${loaded_records}
WHERE source_name = 'performance_measurements'
