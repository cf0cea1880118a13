SELECT indicator_id, entity_id, count(*) AS points, max(yyyymm) AS last_month,
       regr_intercept(actual_value, months) AS fitted_last,
       fitted_last + 12 * regr_slope(actual_value, months) AS forecast
FROM (SELECT *, month_no - max(month_no) OVER (PARTITION BY indicator_id, entity_id) AS months
      FROM ${series_points})
GROUP BY indicator_id, entity_id
HAVING points >= 6
