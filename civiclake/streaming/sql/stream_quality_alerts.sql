SELECT source_table, date_trunc('week', _ingest_ts)::DATE AS week_start,
       count(*) AS row_count,
       count(*) FILTER (id IS NULL) AS null_ids,
       count(*) FILTER (day IS NULL) AS null_dates,
       count(*) FILTER (id IS NULL OR day IS NULL) AS failed_rows,
       failed_rows * 20 > row_count AS alert
FROM ${raw_keys}
WHERE is_event
GROUP BY source_table, week_start
