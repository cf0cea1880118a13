SELECT 'first' AS phase, * FROM (
    WITH public_entities AS (
        FROM main.public_entities WHERE year(_ingest_ts) < 2025
    ), performance_indicators AS (
        FROM main.performance_indicators WHERE year(_ingest_ts) < 2025
    ), performance_measurements AS (
        FROM main.performance_measurements WHERE year(_ingest_ts) < 2025
    ), beneficiary_satisfaction AS (
        FROM main.beneficiary_satisfaction WHERE year(_ingest_ts) < 2025
    ), training_programs AS (
        FROM main.training_programs WHERE year(_ingest_ts) < 2025
    )
    FROM ${rows_by_layer_and_sector}
)
UNION ALL SELECT 'refreshed', * FROM ${rows_by_layer_and_sector}
