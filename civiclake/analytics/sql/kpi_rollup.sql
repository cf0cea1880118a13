SELECT CASE grouping(sector, entity_id) WHEN 0 THEN 'entity' WHEN 1 THEN 'sector' ELSE 'all'
       END AS level,
       yyyymm, sector, entity_id,
       count(*) AS measurements,
       count(on_target_flag) AS judged,
       avg(on_target_flag::INT) AS on_target_share,
       avg(variance_pct_calc) FILTER (isfinite(variance_pct_calc)) AS mean_variance_pct
FROM ${fact_performance_measurements}
GROUP BY yyyymm, ROLLUP (sector, entity_id)
