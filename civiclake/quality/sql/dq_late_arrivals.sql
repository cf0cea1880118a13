SELECT source_table, strftime(day, '%Y-%m') AS yyyymm,
       count(*) AS row_count,
       count(*) FILTER (loaded - day > 30) AS late_rows,
       avg(loaded - day) AS mean_lag_days,
       max(loaded - day)::INT AS max_lag_days,
       list(loaded ORDER BY loaded)[(95 * count(*) + 99) // 100] AS complete_on
FROM (SELECT *, _ingest_ts::DATE AS loaded FROM ${raw_keys})
WHERE id IS NOT NULL AND day IS NOT NULL
GROUP BY source_table, yyyymm
