WITH records AS (
    SELECT sector, year, entity_id, entity_name_en,
           count(on_target_flag) AS judged, avg(on_target_flag::INT) AS on_target_share
    FROM ${fact_performance_measurements}
    WHERE sector IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
    HAVING judged >= 10
)
SELECT sector, year,
       (row_number() OVER (PARTITION BY sector, year
                           ORDER BY on_target_share DESC, judged DESC, entity_id))::INT AS place,
       entity_id, entity_name_en, judged, on_target_share,
       count(*) OVER (PARTITION BY sector, year) AS competitors
FROM records
QUALIFY place <= 5
