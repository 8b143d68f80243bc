WITH keys (table_name, id, value) AS (
    SELECT 'fact_admissions', admission_id, source_admission_id FROM fact_admissions
    UNION ALL SELECT 'dim_patients', patient_id, patient_source_id FROM dim_patients
    UNION ALL SELECT 'dim_doctors', doctor_id, doctor_name FROM dim_doctors
    UNION ALL SELECT 'dim_hospitals', hospital_id, hospital_name FROM dim_hospitals
    UNION ALL SELECT 'dim_insurance', insurance_id, insurance_provider FROM dim_insurance
)
SELECT table_name, lower(rtrim(value, ' ')) AS key_text, count(*) AS row_count,
       min(id) AS lowest_id, max(id) AS highest_id
FROM keys
GROUP BY ALL
HAVING count(*) > 1
