WITH readings AS (
    SELECT indicator_id, entity_id, _ingest_timestamp AS _ingest_ts, measurement_date,
           actual_value, target_value
    FROM ${series_reports}
    WHERE isfinite(actual_value) AND isfinite(target_value)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY indicator_id, entity_id, _ingest_timestamp
        ORDER BY measurement_date DESC, actual_value DESC, target_value DESC)
)
SELECT *, if(actual_value >= target_value, 'recovered', 'missed') AS alert
FROM readings AS r
WHERE NOT EXISTS (FROM readings AS e
                  WHERE e.indicator_id = r.indicator_id AND e.entity_id = r.entity_id
                    AND e._ingest_ts < r._ingest_ts AND e.measurement_date > r.measurement_date)
QUALIFY (actual_value >= target_value) <> lag(actual_value >= target_value, 1, true)
    OVER (PARTITION BY indicator_id, entity_id ORDER BY _ingest_ts)
