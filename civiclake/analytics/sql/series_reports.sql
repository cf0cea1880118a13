SELECT *, year * 12 + month - 1 AS month_no
FROM ${cleaned_measurements}
WHERE indicator_id IS NOT NULL AND entity_id IS NOT NULL AND measurement_date IS NOT NULL
