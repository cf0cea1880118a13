SELECT * EXCLUDE (_source_file)
FROM ${cleaned_entities}
QUALIFY 1 = row_number() OVER (
    PARTITION BY entity_id, _ingest_timestamp
    ORDER BY _source_file DESC, entity_name_en DESC, sector DESC, entity_category DESC,
             establishment_date DESC, entity_status DESC, region DESC, contact_email DESC,
             contact_phone DESC)
