SELECT yyyymm,
       count(*) FILTER (_ingest_timestamp < '2025-10-01') AS rows_before,
       count(*) AS rows_after,
       count(*) FILTER (on_target_flag) AS on_target_rows,
       rows_after > rows_before AS touched
FROM ${cleaned_measurements}
GROUP BY yyyymm
