SELECT line_id, patient_name, gender, blood_type, medical_condition, doctor, hospital,
       insurance_provider, room_number, admission_type, medication, test_results
FROM {{cleaned_lines}}
