WITH points AS ${series_points}
SELECT indicator_id, entity_id,
       strftime(measurement_date + to_months(age), '%Y-%m') AS yyyymm,
       actual_value, measurement_date AS measured_on, age AS age_months
FROM (SELECT *, unnest(range(12))::INT AS age FROM points)
WHERE month_no + age <= (SELECT max(month_no) FROM points)
QUALIFY age = min(age) OVER (PARTITION BY indicator_id, entity_id, month_no + age)
