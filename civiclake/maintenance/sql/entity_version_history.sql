WITH starts AS (
    SELECT *
    FROM ${entity_per_load}
    QUALIFY [sector, entity_category, entity_status, region] IS DISTINCT FROM
        lag([sector, entity_category, entity_status, region])
        OVER (PARTITION BY entity_id ORDER BY _ingest_timestamp)
)
SELECT entity_id, (row_number() OVER entity)::INT AS version_no,
       sector, entity_category, entity_status, region,
       _ingest_timestamp AS valid_from,
       lead(_ingest_timestamp) OVER entity AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW entity AS (PARTITION BY entity_id ORDER BY _ingest_timestamp)
