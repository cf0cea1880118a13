-- Without the JSON form of each record, whose layout is Spark's.
SELECT source_table, id_column || '_not_null' AS rule_name, entity_id, _source_file, _ingest_ts
FROM ${raw_keys}
WHERE id IS NULL
