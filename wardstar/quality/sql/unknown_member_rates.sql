SELECT date_trunc('month', admission_date)::DATE AS month_start, table_name,
       count(*) AS admissions,
       count(*) FILTER (member_id = -1) AS unknown_admissions,
       coalesce(sum(billing_amount) FILTER (member_id = -1), 0)::DECIMAL(22, 2) AS unknown_billing,
       unknown_admissions / admissions AS unknown_share
FROM fact_admissions
UNPIVOT (member_id FOR table_name IN (patient_id AS dim_patients, doctor_id AS dim_doctors,
                                      hospital_id AS dim_hospitals, insurance_id AS dim_insurance))
GROUP BY month_start, table_name
