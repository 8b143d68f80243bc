SELECT batch_id, source_admission_id, patient_name, min(age) AS age, gender, blood_type,
       medical_condition, date_of_admission, doctor, hospital, insurance_provider, billing_amount,
       room_number, admission_type, discharge_date, medication, test_results, hospital_latitude,
       hospital_longitude
FROM {{keyed_lines}}
WHERE len(missing) = 0
GROUP BY ALL
