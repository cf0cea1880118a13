SELECT source_name, delivery_no,
       coalesce(files, 0) AS new_files,
       coalesce(records, 0) AS new_rows,
       sum(coalesce(records, 0)) OVER (PARTITION BY source_name ORDER BY delivery_no)::BIGINT
           AS total_rows
FROM (SELECT DISTINCT source_name, delivery_no FROM landing_lines)
NATURAL LEFT JOIN (
    SELECT source_name, delivery_no, count(*) AS files FROM ${first_deliveries} GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT source_name, delivery_no, count(*) FILTER (is_record) AS records
    FROM ${loaded_lines} GROUP BY ALL)
