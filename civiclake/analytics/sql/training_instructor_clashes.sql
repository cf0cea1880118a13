WITH bookings AS (
    SELECT DISTINCT training_id, lower(instructor_name) AS instructor, start_date, end_date
    FROM ${cleaned_courses}
    WHERE end_date >= start_date AND instructor NOT IN ('', 'tbd')
)
SELECT a.*,
       count(DISTINCT b.training_id) AS clashing_courses,
       min(b.training_id) AS first_clash_id,
       max(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1)::INT
           AS longest_overlap_days
FROM bookings AS a
JOIN bookings AS b ON a.instructor = b.instructor AND a.training_id <> b.training_id
                  AND a.start_date <= b.end_date AND b.start_date <= a.end_date
GROUP BY ALL
