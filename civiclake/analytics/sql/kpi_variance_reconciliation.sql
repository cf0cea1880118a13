SELECT measurement_id, indicator_id, entity_id, measurement_date,
       variance_percentage AS supplied_pct,
       (actual_value - target_value) / target_value * 100 AS computed_pct,
       supplied_pct - computed_pct AS gap,
       least(supplied_pct, computed_pct) < 0 AND greatest(supplied_pct, computed_pct) > 0
           AS opposite_sign
FROM ${cleaned_measurements}
WHERE isfinite(actual_value) AND isfinite(target_value) AND target_value <> 0
  AND isfinite(variance_percentage) AND abs(gap) > 0.5
