SELECT source_admission_id, field_name, effect
FROM staging_admissions, LATERAL (
    VALUES ('date_of_admission', 'no_fact', date_of_admission IS NULL),
           ('patient_name', 'no_patient', patient_name IS NULL),
           ('gender', 'no_patient', gender IS NULL),
           ('blood_type', 'no_patient', blood_type IS NULL),
           ('doctor', 'no_member', coalesce(rtrim(doctor, ' '), '') = ''),
           ('hospital', 'no_member', coalesce(rtrim(hospital, ' '), '') = ''),
           ('insurance_provider', 'no_member', coalesce(rtrim(insurance_provider, ' '), '') = '')
) rules (field_name, effect, is_lacking)
WHERE is_lacking
