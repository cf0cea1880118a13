SELECT * EXCLUDE (_ingest_timestamp, _source_file) FROM ${cleaned_measurements}
