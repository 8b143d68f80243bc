SELECT admission_id, year(admission_date)::INTEGER AS admission_year, admission_date, discharge_date,
       stay AS length_of_stay, age_at_admission, admission_type, medical_condition, billing_amount,
       patient_name, gender, blood_type, doctor_name, hospital_name, hospital_latitude,
       hospital_longitude, insurance_provider
FROM {{stays}}
LEFT JOIN dim_patients USING (patient_id)
LEFT JOIN dim_doctors USING (doctor_id)
LEFT JOIN dim_hospitals USING (hospital_id)
LEFT JOIN dim_insurance USING (insurance_id)
