SELECT *
FROM ${series_reports}
WHERE isfinite(actual_value)
QUALIFY 1 = row_number() OVER (
    PARTITION BY indicator_id, entity_id, yyyymm
    ORDER BY measurement_date DESC, _ingest_timestamp DESC, actual_value DESC)
