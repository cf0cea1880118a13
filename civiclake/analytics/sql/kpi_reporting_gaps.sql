WITH reports AS (
    SELECT indicator_id, entity_id, measurement_date, period_months,
           month_no // period_months AS period
    FROM ${series_reports}
    JOIN (SELECT indicator_id,
                 CASE lower(measurement_frequency) WHEN 'monthly' THEN 1 WHEN 'quarterly' THEN 3
                      WHEN 'semi-annual' THEN 6 WHEN 'annual' THEN 12 END AS period_months
          FROM ${dim_performance_indicators}) USING (indicator_id)
    WHERE period_months IS NOT NULL
), expected AS (
    SELECT indicator_id, entity_id, unnest(generate_series(min(period), max(period))) AS due
    FROM reports
    GROUP BY indicator_id, entity_id
)
SELECT indicator_id, entity_id,
       make_date(due * period_months // 12, due * period_months % 12 + 1, 1) AS period_start,
       period_months, max(measurement_date) AS last_reported
FROM expected
JOIN reports USING (indicator_id, entity_id)
WHERE period <= due
GROUP BY indicator_id, entity_id, due, period_months
HAVING max(period) < due
