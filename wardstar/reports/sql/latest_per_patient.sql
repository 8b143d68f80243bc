SELECT patient_id, patient_name, admission_id AS last_admission_id,
       admission_date AS last_admission_date, hospital_id AS last_hospital_id,
       medical_condition AS last_condition,
       (admission_date - lead(admission_date) OVER latest_first)::INTEGER AS days_since_previous,
       count(*) OVER (PARTITION BY patient_id) AS admissions,
       (sum(billing_amount) OVER (PARTITION BY patient_id))::DECIMAL(22, 2) AS total_billing
FROM fact_admissions LEFT JOIN dim_patients USING (patient_id)
WHERE patient_id <> -1
WINDOW latest_first AS (
    PARTITION BY patient_id ORDER BY admission_date DESC, source_admission_id, admission_id)
QUALIFY row_number() OVER latest_first = 1
