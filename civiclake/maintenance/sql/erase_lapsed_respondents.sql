WITH judged AS (
    SELECT *, if(
        beneficiary_id ISNULL,
        coalesce(survey_date, _ingest_ts::DATE),
        max(coalesce(survey_date, _ingest_ts::DATE)) OVER (PARTITION BY beneficiary_id)
    ) < DATE '2024-01-01' AS lapsed
    FROM beneficiary_satisfaction
), stored AS (
    SELECT '' AS prefix, * FROM judged
    UNION ALL SELECT unnest(['clean_', 'fact_']), * FROM judged WHERE survey_id NOTNULL
)
SELECT prefix || 'beneficiary_satisfaction' AS table_name, strftime(survey_date, '%Y-%m') AS yyyymm,
    count(*) AS row_count,
    count(beneficiary_id) FILTER (NOT lapsed) AS identified_rows,
    count(additional_comments) FILTER (NOT lapsed) AS commented_rows,
    count(*) FILTER (
        lapsed AND (beneficiary_id NOTNULL OR additional_comments NOTNULL)
    ) AS erased_rows
FROM stored GROUP BY ALL
