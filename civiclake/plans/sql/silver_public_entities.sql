SELECT * EXCLUDE (_source_file) FROM ${cleaned_entities}
