SELECT entity_id,
       trim(entity_name_en, ' ') AS entity_name_en,
       trim(sector, ' ') AS sector,
       trim(category, ' ') AS entity_category,
       establishment_date,
       trim(status, ' ') AS entity_status,
       trim(region, ' ') AS region,
       lower(trim(contact_email, ' ')) AS contact_email,
       contact_phone,
       _ingest_ts AS _ingest_timestamp,
       _source_file
FROM public_entities
WHERE entity_id IS NOT NULL
