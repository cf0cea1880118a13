FROM ${cleaned_indicators}
QUALIFY row_number() OVER (
    PARTITION BY indicator_id, _ingest_timestamp
    ORDER BY _source_file DESC, indicator_code DESC, indicator_name_en DESC,
        indicator_category DESC, indicator_subcategory DESC, unit DESC, measurement_frequency DESC,
        target_value_2024 DESC, baseline_value_2023 DESC, indicator_status DESC,
        owner_entity_id DESC, vision_2030_program DESC
) = 1
