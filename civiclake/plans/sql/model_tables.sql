SELECT *
FROM (VALUES
    ('bronze', 'public_entities', 11, ''),
    ('bronze', 'performance_indicators', 14, ''),
    ('bronze', 'performance_measurements', 18, ''),
    ('bronze', 'beneficiary_satisfaction', 18, ''),
    ('bronze', 'training_programs', 20, ''),
    ('silver', 'clean_public_entities', 10, 'public_entities'),
    ('silver', 'clean_performance_indicators', 13, 'performance_indicators'),
    ('silver', 'clean_performance_measurements', 21, 'performance_measurements'),
    ('silver', 'clean_beneficiary_satisfaction', 19, 'beneficiary_satisfaction'),
    ('silver', 'clean_training_programs', 24, 'training_programs'),
    ('gold', 'dim_public_entities', 9, 'clean_public_entities'),
    ('gold', 'dim_performance_indicators', 12, 'clean_performance_indicators'),
    ('gold', 'fact_performance_measurements', 40,
     'clean_performance_measurements,dim_performance_indicators,dim_public_entities'),
    ('gold', 'fact_beneficiary_satisfaction', 27,
     'clean_beneficiary_satisfaction,dim_public_entities'),
    ('gold', 'fact_training_programs', 32, 'clean_training_programs,dim_public_entities')
) AS tables (layer, table_name, column_count, upstream)
