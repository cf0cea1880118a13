WITH versions AS ${entity_per_load}, dated AS (
    SELECT *, (SELECT coalesce(max(v._ingest_timestamp)
                                   FILTER (v._ingest_timestamp::DATE <= s.survey_date),
                               min(v._ingest_timestamp))
               FROM versions AS v
               WHERE v.entity_id = s.entity_id AND s.survey_date IS NOT NULL) AS version_ts
    FROM ${silver_beneficiary_satisfaction} AS s
)
SELECT survey_id, dated.entity_id, survey_date, overall_satisfaction_score AS score,
       sector, region, entity_status, version_ts,
       CASE WHEN version_ts IS NULL THEN 'none'
            WHEN version_ts::DATE <= survey_date THEN 'in_force'
            ELSE 'backdated' END AS match_kind
FROM dated
LEFT JOIN versions ON versions.entity_id = dated.entity_id AND _ingest_timestamp = version_ts
