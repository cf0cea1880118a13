WITH entities AS (FROM public_entities UNION ALL BY NAME ${loaded_entities}),
     indicators AS (FROM performance_indicators UNION ALL BY NAME ${loaded_indicators}),
     measurements AS (FROM performance_measurements UNION ALL BY NAME ${loaded_measurements}),
     surveys AS (FROM beneficiary_satisfaction UNION ALL BY NAME ${loaded_surveys}),
     courses AS (FROM training_programs UNION ALL BY NAME ${loaded_courses})
SELECT fact_table, sector, yyyymm,
       count(*) AS row_count,
       count(*) FILTER (year(_ingest_timestamp) >= 3000) AS new_rows
FROM (
    WITH public_entities AS (FROM entities),
         performance_indicators AS (FROM indicators),
         performance_measurements AS (FROM measurements),
         beneficiary_satisfaction AS (FROM surveys),
         training_programs AS (FROM courses)
    FROM ${fact_rows_by_load}
)
GROUP BY ALL
