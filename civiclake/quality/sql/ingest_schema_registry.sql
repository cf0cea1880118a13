SELECT source_name,
       (row_number() OVER so_far)::INT AS schema_version,
       delivery_no,
       string_agg(column_name, ',' ORDER BY column_name) AS added_columns,
       (sum(count(*)) OVER so_far)::INT AS column_count
FROM ${delivered_columns}
GROUP BY source_name, delivery_no
WINDOW so_far AS (PARTITION BY source_name ORDER BY delivery_no)
