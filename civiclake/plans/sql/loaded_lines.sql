SELECT *
FROM ${delivered_lines}
SEMI JOIN ${first_deliveries} USING (source_name, file_name, delivery_no)
WHERE len(list_distinct(names)) = len(names)
