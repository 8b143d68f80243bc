SELECT admission_id, 'patient_id' AS column_name, patient_id AS missing_id
FROM fact_admissions ANTI JOIN dim_patients USING (patient_id)
UNION ALL
SELECT admission_id, 'doctor_id', doctor_id
FROM fact_admissions ANTI JOIN dim_doctors USING (doctor_id)
UNION ALL
SELECT admission_id, 'hospital_id', hospital_id
FROM fact_admissions ANTI JOIN dim_hospitals USING (hospital_id)
UNION ALL
SELECT admission_id, 'insurance_id', insurance_id
FROM fact_admissions ANTI JOIN dim_insurance USING (insurance_id)
