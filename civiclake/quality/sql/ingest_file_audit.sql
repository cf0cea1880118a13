WITH contents AS (
    SELECT source_name, delivery_no, file_name, max(modified_ts) AS modified_ts,
           list(line_text ORDER BY line_no) FILTER (line_text IS NOT NULL) AS content
    FROM landing_lines
    GROUP BY source_name, delivery_no, file_name
), shapes AS (
    SELECT source_name, delivery_no, file_name, count(*) FILTER (is_record) AS records,
           bool_or(len(list_distinct(names)) < len(names)) AS repeats
    FROM ${delivered_lines}
    GROUP BY source_name, delivery_no, file_name
), files AS (
    SELECT *, CASE WHEN delivery_no > min(delivery_no) OVER (PARTITION BY source_name, file_name)
                   THEN 'rewritten'
                   WHEN records IS NULL THEN 'empty'
                   WHEN repeats THEN 'bad_header'
                   WHEN records = 0 THEN 'header_only'
                   ELSE 'ingested' END AS status
    FROM contents NATURAL LEFT JOIN shapes
)
SELECT source_name, delivery_no, file_name, status,
       coalesce(records, 0) AS record_count,
       if(status = 'ingested', records, 0) AS loaded_rows,
       CASE WHEN status = 'ingested' AND row_number() OVER same > 1
            THEN first_value(file_name) OVER same END AS copy_of,
       EXISTS (FROM files AS earlier
               WHERE earlier.source_name = f.source_name AND earlier.delivery_no < f.delivery_no
                 AND f.modified_ts < earlier.modified_ts - INTERVAL 7 DAY) AS stale
FROM files AS f
WINDOW same AS (PARTITION BY source_name, status, content ORDER BY delivery_no, file_name)
