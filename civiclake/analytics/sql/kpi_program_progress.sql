WITH results AS (
    SELECT indicator_id, entity_id AS owner_entity_id, actual_value
    FROM ${series_points}
    WHERE year = 2024
    QUALIFY month = max(month) OVER (PARTITION BY indicator_id, entity_id)
), scored AS (
    SELECT vision_2030_program,
           CASE WHEN isfinite(target_value_2024) AND isfinite(baseline_value_2023)
                 AND target_value_2024 <> baseline_value_2023
           THEN (actual_value - baseline_value_2023) / (target_value_2024 - baseline_value_2023)
           END AS progress
    FROM ${dim_performance_indicators}
    LEFT JOIN results USING (indicator_id, owner_entity_id)
)
SELECT vision_2030_program, count(*) AS indicators, count(progress) AS scored,
       count(*) FILTER (progress >= 1) AS reached, median(progress) AS median_progress
FROM scored
GROUP BY vision_2030_program
