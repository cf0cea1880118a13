WITH courses AS (
    SELECT DISTINCT training_id, entity_id, start_date, end_date, participants
    FROM ${cleaned_courses}
    WHERE entity_id IS NOT NULL AND end_date >= start_date AND participants > 0
), loads AS (
    SELECT entity_id, running, sum(participants)::BIGINT AS staff, count(*) AS n
    FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS running
          FROM courses)
    GROUP BY ALL
)
SELECT entity_id, staff AS peak_participants, running AS peak_date, n AS peak_courses,
       count(*) OVER (PARTITION BY entity_id) AS busy_days
FROM loads
QUALIFY 1 = row_number() OVER (PARTITION BY entity_id ORDER BY staff DESC, running)
