SELECT r.survey_id, r.beneficiary_type, r.service_category, integers.wait_minutes, r.form_version,
       _source_file
FROM ${loaded_records}
WHERE source_name = 'beneficiary_satisfaction'
