WITH m AS (
    SELECT entity_id, yyyymm, count(*) AS n, avg(on_target_flag::INT) AS on_target_share
    FROM ${cleaned_measurements} GROUP BY ALL
), s AS (
    SELECT entity_id, yyyymm, count(*) AS n, avg(overall_satisfaction_score) AS mean_satisfaction,
           avg(would_recommend_flag::INT) AS recommend_share
    FROM ${cleaned_surveys} GROUP BY ALL
), c AS (
    SELECT entity_id, yyyymm, count(*) AS n,
           sum(completed) FILTER (participants > 0)
           / sum(participants) FILTER (participants > 0 AND completed IS NOT NULL) AS rate,
           sum(total_training_cost) FILTER (isfinite(total_training_cost)) AS training_cost
    FROM ${cleaned_courses} GROUP BY entity_id, yyyymm
)
SELECT entity_id, yyyymm, sector,
       coalesce(m.n, 0) AS measurements, on_target_share,
       coalesce(s.n, 0) AS surveys, mean_satisfaction, recommend_share,
       coalesce(c.n, 0) AS courses, rate AS completion_rate, training_cost
FROM m
FULL JOIN s USING (entity_id, yyyymm)
FULL JOIN c USING (entity_id, yyyymm)
LEFT JOIN ${dim_public_entities} USING (entity_id)
WHERE entity_id IS NOT NULL AND yyyymm IS NOT NULL
