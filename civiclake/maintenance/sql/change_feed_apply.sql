WITH yearly AS (
    SELECT training_id, year(_ingest_ts) AS year, entity_id, number_completed
    FROM training_programs
    WHERE training_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY training_id, year(_ingest_ts)
        ORDER BY _ingest_ts DESC, _source_file DESC, entity_id DESC, number_completed DESC)
), compared AS (
    SELECT *, lag(year) OVER course IS NOT NULL
              AND (entity_id IS DISTINCT FROM lag(entity_id) OVER course
                   OR number_completed IS DISTINCT FROM lag(number_completed) OVER course) AS changed
    FROM yearly
    WINDOW course AS (PARTITION BY training_id ORDER BY year)
), latest AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY training_id) AS changes
    FROM compared
    QUALIFY year = max(year) OVER (PARTITION BY training_id)
)
SELECT entity_id, count(*) AS courses, coalesce(sum(number_completed), 0)::BIGINT AS completed,
       sum(changes)::BIGINT AS updates
FROM latest
GROUP BY entity_id
