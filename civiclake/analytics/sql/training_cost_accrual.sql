WITH days AS (
    SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS running
    FROM ${cleaned_courses}
    WHERE entity_id IS NOT NULL AND end_date >= start_date AND isfinite(total_training_cost)
)
SELECT entity_id, strftime(running, '%Y-%m') AS yyyymm,
       count(*) FILTER (running = start_date OR day(running) = 1) AS courses,
       count(*) AS course_days,
       sum(total_training_cost / training_days) AS accrued_cost
FROM days
GROUP BY entity_id, strftime(running, '%Y-%m')
