SELECT measurement_id, indicator_id, entity_id, measurement_date,
       trim(measurement_period, ' ') AS measurement_period,
       actual_value, target_value, baseline_value,
       TRY_CAST(variance_percentage AS DOUBLE) AS variance_percentage,
       trim(status, ' ') AS status,
       trim(performance_level, ' ') AS performance_level,
       trim(trend, ' ') AS trend,
       trim(data_source, ' ') AS data_source,
       verified_date,
       trim(verified_by, ' ') AS verified_by,
       trim(notes, ' ') AS notes,
       year(measurement_date)::INT AS year,
       month(measurement_date)::INT AS month,
       strftime(measurement_date, '%Y-%m') AS yyyymm,
       CASE WHEN target_value <> 0 AND actual_value IS NOT NULL
            THEN (actual_value - target_value) / target_value * 100
            ELSE TRY_CAST(variance_percentage AS DOUBLE) END AS variance_pct_calc,
       actual_value >= target_value AS on_target_flag,
       _ingest_ts AS _ingest_timestamp,
       _source_file
FROM performance_measurements
WHERE measurement_id IS NOT NULL
