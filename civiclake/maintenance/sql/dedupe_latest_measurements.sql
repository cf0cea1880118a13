SELECT * EXCLUDE (_ingest_timestamp, _source_file),
       count(*) OVER (PARTITION BY measurement_id) AS rows_seen
FROM ${cleaned_measurements}
QUALIFY 1 = row_number() OVER (
    PARTITION BY measurement_id
    ORDER BY _ingest_timestamp DESC, _source_file DESC, indicator_id DESC, entity_id DESC,
             measurement_date DESC, measurement_period DESC, actual_value DESC, target_value DESC,
             baseline_value DESC, variance_percentage DESC, status DESC, performance_level DESC,
             trend DESC, data_source DESC, verified_date DESC, verified_by DESC, notes DESC)
