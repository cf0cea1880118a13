-- Without the numbers of files, which depend on how the rows were written.
SELECT strftime(_ingest_ts, '%Y-%m') AS load_month,
       count(*) AS row_count,
       count(DISTINCT survey_id) AS survey_count,
       count(DISTINCT _ingest_ts::DATE)::INT AS load_days
FROM beneficiary_satisfaction
GROUP BY ALL
