SELECT source_name, column_name, min(delivery_no) AS delivery_no
FROM (SELECT source_name, delivery_no, unnest(names) AS column_name FROM ${loaded_lines} WHERE n = 1)
WHERE column_name <> ''
GROUP BY ALL
