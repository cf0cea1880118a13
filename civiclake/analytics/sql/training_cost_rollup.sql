WITH sums AS (
    SELECT (3 - grouping(year) - grouping(training_category) - grouping(delivery_method))::INT
               AS depth,
           year, training_category, delivery_method, count(*) AS courses,
           sum(participants) AS participants, sum(completed) AS completed,
           sum(total_training_cost) AS total_cost
    FROM ${cleaned_courses}
    WHERE participants > 0 AND completed IS NOT NULL AND isfinite(total_training_cost)
    GROUP BY ROLLUP (year, training_category, delivery_method)
    HAVING courses > 0
)
SELECT *, completed / participants AS completion_rate,
       CASE WHEN completed > 0 THEN total_cost / completed END AS cost_per_completion
FROM sums
