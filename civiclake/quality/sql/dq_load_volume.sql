WITH loads AS (
    SELECT source_table, date_trunc('week', _ingest_ts)::DATE AS week_start
    FROM (
        SELECT 'performance_measurements' AS source_table, _ingest_ts FROM performance_measurements
        UNION ALL SELECT 'beneficiary_satisfaction', _ingest_ts FROM beneficiary_satisfaction
        UNION ALL SELECT 'training_programs', _ingest_ts FROM training_programs
    )
), calendar AS (
    SELECT source_table, unnest(generate_series(
        min(week_start), (SELECT max(week_start) FROM loads), INTERVAL 7 DAY
    ))::DATE AS week_start
    FROM loads GROUP BY source_table
), weeks AS (
    SELECT source_table, week_start, count(loads.week_start) AS row_count
    FROM calendar LEFT JOIN loads USING (source_table, week_start) GROUP BY ALL
), compared AS (
    SELECT *, median(row_count) OVER (
        PARTITION BY source_table ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    ) AS usual_rows
    FROM weeks
)
SELECT *, CASE
    WHEN row_count = 0 THEN 'missing'
    WHEN row_count < usual_rows / 2 THEN 'low'
    WHEN row_count > usual_rows * 2 THEN 'high'
    ELSE 'normal' END AS status
FROM compared
