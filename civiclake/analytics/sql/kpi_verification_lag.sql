WITH grouped AS (
    SELECT data_source, year, count(*) AS measurements,
           count(*) FILTER (days IS NULL) AS unverified,
           count(*) FILTER (days < 0) AS predated,
           list(days ORDER BY days) FILTER (days >= 0) AS lags
    FROM (SELECT *, (verified_date - measurement_date)::INT AS days FROM ${cleaned_measurements})
    WHERE year IS NOT NULL
    GROUP BY data_source, year
)
SELECT * EXCLUDE (lags), list_avg(lags) AS mean_days,
       lags[(50 * len(lags) + 99) // 100] AS p50_days,
       lags[(90 * len(lags) + 99) // 100] AS p90_days
FROM grouped
