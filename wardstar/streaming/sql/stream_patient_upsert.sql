SELECT patient_key, patient_name, gender, blood_type, age, date_of_admission AS last_admission_date,
       admissions
FROM {{latest_staged_patients}}
