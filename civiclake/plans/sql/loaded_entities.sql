SELECT r.entity_id, r.entity_name_en, r.sector, r.category, dates.establishment_date, r.status,
       r.region, r.contact_email, r.contact_phone, _ingest_ts, _source_file
FROM ${loaded_records}
WHERE source_name = 'public_entities'
