WITH stored (table_name, row_count, unknown_members) AS (
    SELECT 'staging_admissions', count(*), 0::BIGINT FROM staging_admissions
    UNION ALL SELECT 'fact_admissions', count(*), 0 FROM fact_admissions
    UNION ALL SELECT 'dim_patients', count(*), count(*) FILTER (patient_id = -1) FROM dim_patients
    UNION ALL SELECT 'dim_doctors', count(*), count(*) FILTER (doctor_id = -1) FROM dim_doctors
    UNION ALL SELECT 'dim_hospitals', count(*), count(*) FILTER (hospital_id = -1) FROM dim_hospitals
    UNION ALL SELECT 'dim_insurance', count(*), count(*) FILTER (insurance_id = -1) FROM dim_insurance
)
SELECT 'create' AS phase, * FROM stored
UNION ALL
SELECT 'reset', table_name, starts_with(table_name, 'dim_')::BIGINT,
       starts_with(table_name, 'dim_')::BIGINT
FROM stored
