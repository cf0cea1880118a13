WITH fields AS (
    SELECT source_name, delivery_no, unnest(names) AS column_name, unnest(fields) AS text
    FROM ${loaded_lines}
    WHERE is_record
), trials AS (
    SELECT source_name, column_name, delivery_no,
           min(delivery_no) OVER (PARTITION BY source_name, column_name) AS typed_in_delivery,
           unnest([1, 2, 3, 4, 5]) AS preference,
           unnest(['bigint', 'double', 'date', 'boolean', 'string']) AS inferred_type,
           unnest([regexp_full_match(text, '[+-]?\d{1,18}'),
                   regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
                   regexp_full_match(text, '\d{4}-\d\d-\d\d') AND TRY_CAST(text AS DATE) NOTNULL,
                   lower(text) IN ('true', 'false'),
                   true]) AS fits
    FROM fields
    WHERE text <> ''
), chosen AS (
    SELECT source_name, column_name, inferred_type, typed_in_delivery,
           count(*) AS found, count(*) FILTER (NOT fits) AS misfits
    FROM trials
    WHERE column_name <> 'contact_phone' OR inferred_type = 'string'
    GROUP BY source_name, column_name, inferred_type, typed_in_delivery, preference
    HAVING bool_and(fits OR delivery_no > typed_in_delivery)
    QUALIFY preference = min(preference) OVER (PARTITION BY source_name, column_name)
)
SELECT source_name, column_name, inferred_type, typed_in_delivery,
       coalesce(found, 0) AS value_count, coalesce(misfits, 0) AS misfit_count
FROM ${delivered_columns}
LEFT JOIN chosen USING (source_name, column_name)
