-- Without the comments, which are free text.
SELECT layer, table_name, layer AS quality, column_count, count(r.table_name) AS row_count, upstream
FROM ${model_tables}
LEFT JOIN ${model_rows} AS r USING (table_name)
GROUP BY ALL
