WITH used AS (
    SELECT measurement_id, indicator_id, entity_id, measurement_date,
           (actual_value - target_value) / target_value * 100 AS variance_pct
    FROM ${cleaned_measurements}
    WHERE indicator_id IS NOT NULL
      AND isfinite(actual_value) AND isfinite(target_value) AND target_value <> 0
    QUALIFY count(*) OVER (PARTITION BY indicator_id) >= 8
), centred AS (
    SELECT *, median(variance_pct) OVER (PARTITION BY indicator_id) AS median_pct FROM used
), scaled AS (
    SELECT *, median(abs(variance_pct - median_pct)) OVER (PARTITION BY indicator_id) AS spread
    FROM centred
)
SELECT *, 0.6745::DOUBLE * (variance_pct - median_pct) / spread AS robust_z
FROM scaled
WHERE spread <> 0 AND abs(robust_z) > 3.5
