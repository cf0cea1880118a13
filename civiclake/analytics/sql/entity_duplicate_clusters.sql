WITH RECURSIVE contacts AS (
    SELECT entity_id, if(contains(contact_email, '@'), contact_email, NULL) AS mailbox,
           ltrim(regexp_replace(contact_phone, '[^0-9]', '', 'g'), '0') AS phone
    FROM ${cleaned_entities}
), links AS (
    SELECT a.entity_id AS here, b.entity_id AS there
    FROM contacts AS a JOIN contacts AS b USING (mailbox)
    UNION
    SELECT a.entity_id, b.entity_id
    FROM contacts AS a JOIN contacts AS b USING (phone) WHERE length(phone) >= 7
), reach AS (
    SELECT DISTINCT entity_id, entity_id AS here FROM contacts
    UNION
    SELECT entity_id, there FROM reach JOIN links USING (here)
)
SELECT entity_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY entity_id
