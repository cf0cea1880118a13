WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY indicator_id, entity_id ORDER BY yyyymm)
           - row_number() OVER (PARTITION BY indicator_id, entity_id, missed ORDER BY yyyymm) AS run,
           max(measurement_date) OVER (PARTITION BY indicator_id, entity_id) AS series_end
    FROM ${judged_points}
)
SELECT indicator_id, entity_id,
       min(measurement_date) AS first_date, max(measurement_date) AS last_date, count(*) AS points,
       sum(target_value - actual_value) AS total_shortfall, last_date = series_end AS ongoing
FROM numbered
WHERE missed
GROUP BY indicator_id, entity_id, run, series_end
HAVING points >= 3
