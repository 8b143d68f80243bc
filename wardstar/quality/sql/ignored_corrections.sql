SELECT admission_id, field_name, stored_value, staged_value
FROM fact_admissions f
JOIN staging_admissions s USING (source_admission_id)
LEFT JOIN dim_insurance i USING (insurance_id),
LATERAL (
    VALUES ('age', f.age_at_admission::VARCHAR, s.age::VARCHAR),
           ('discharge_date', f.discharge_date::VARCHAR, s.discharge_date::VARCHAR),
           ('admission_type', f.admission_type, s.admission_type),
           ('medication', f.medication, s.medication),
           ('test_results', f.test_results, s.test_results),
           ('insurance_provider', i.insurance_provider,
            CASE WHEN rtrim(s.insurance_provider, ' ') <> '' THEN s.insurance_provider
                 ELSE 'Unknown' END)
) fields (field_name, stored_value, staged_value)
WHERE lower(rtrim(stored_value, ' ')) IS DISTINCT FROM lower(rtrim(staged_value, ' '))
