SELECT min(admission_id) AS first_admission_id, patient_id, hospital_id, admission_date,
       count(*) AS fact_count, count(DISTINCT source_admission_id) AS distinct_keys,
       sum(coalesce(billing_amount, 0))::DECIMAL(22, 2) AS total_billing,
       (total_billing - arg_max(coalesce(billing_amount, 0), admission_id))::DECIMAL(22, 2)
           AS excess_billing
FROM fact_admissions
WHERE patient_id <> -1
GROUP BY patient_id, admission_date, doctor_id, hospital_id, lower(medical_condition)
HAVING count(*) > 1
