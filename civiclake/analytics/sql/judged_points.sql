SELECT *, actual_value < target_value AS missed
FROM ${series_reports}
WHERE isfinite(actual_value) AND isfinite(target_value)
QUALIFY 1 = row_number() OVER (
    PARTITION BY indicator_id, entity_id, yyyymm
    ORDER BY measurement_date DESC, _ingest_timestamp DESC, actual_value DESC, target_value DESC)
