-- Every line of every delivered file, cut into fields, with the names in its file's header.
WITH numbered AS (
    SELECT source_name, delivery_no, file_name,
           regexp_replace(line_text, '\r$', '') AS line,
           row_number() OVER (PARTITION BY source_name, delivery_no, file_name ORDER BY line_no) AS n
    FROM landing_lines
    WHERE line_text IS NOT NULL
), cut AS (
    SELECT *, [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(
                   ',' || if(n = 1, ltrim(line, chr(65279)), line), ',("(?:[^"]|"")*"|[^,]*)', 1)
              ] AS fields
    FROM numbered
)
SELECT *,
       n > 1 AND regexp_matches(line, '\S') AS is_record,
       first_value([lower(trim(field, ' ')) FOR field IN fields])
           OVER (PARTITION BY source_name, delivery_no, file_name ORDER BY n) AS names
FROM cut
