WITH reports AS (
    SELECT *, year(measurement_date)::INT AS year, actual_value >= target_value AS met,
        count(*) OVER (PARTITION BY measurement_id) AS reports,
        count(*) OVER (PARTITION BY measurement_id, _ingest_ts) AS reports_in_load,
        min(_ingest_ts) OVER (PARTITION BY measurement_id) AS first_load,
        row_number() OVER (
            PARTITION BY measurement_id
            ORDER BY _ingest_ts, _source_file, actual_value NULLS FIRST, target_value NULLS FIRST,
                entity_id NULLS FIRST, year(measurement_date) NULLS FIRST
        ) AS report_no
    FROM performance_measurements WHERE measurement_id NOTNULL
), ends AS (
    SELECT b.entity_id, b.year, a.met AS met_before, b.met AS met_after,
        b._ingest_ts::DATE - a._ingest_ts::DATE AS days,
        a._ingest_ts < b._ingest_ts AND (
            a.actual_value IS DISTINCT FROM b.actual_value
            OR a.target_value IS DISTINCT FROM b.target_value
        ) AS changed
    FROM reports a JOIN reports b USING (measurement_id)
    WHERE a._ingest_ts = a.first_load AND a.report_no = a.reports_in_load
        AND b.report_no = b.reports
)
SELECT entity_id, year, count(*) AS measurements,
    count(*) FILTER (changed) AS corrected,
    count(*) FILTER (changed AND met_after > met_before) AS turned_met,
    count(*) FILTER (changed AND met_after < met_before) AS turned_missed,
    avg(days) FILTER (changed) AS mean_days_to_correct
FROM ends GROUP BY ALL
