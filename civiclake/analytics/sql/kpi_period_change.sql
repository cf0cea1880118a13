WITH points AS ${series_points}
SELECT p.indicator_id, p.entity_id, p.yyyymm, p.actual_value,
       b.actual_value AS previous_value,
       p.month_no - b.month_no AS months_since,
       (p.actual_value - b.actual_value) / nullif(abs(b.actual_value), 0) * 100 AS change_pct,
       y.actual_value AS year_ago_value
FROM points AS p
ASOF LEFT JOIN points AS b
    ON b.indicator_id = p.indicator_id AND b.entity_id = p.entity_id AND p.month_no > b.month_no
LEFT JOIN points AS y
    ON y.indicator_id = p.indicator_id AND y.entity_id = p.entity_id AND y.month_no = p.month_no - 12
