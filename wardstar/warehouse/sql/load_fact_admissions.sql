WITH patients AS {{load_dim_patients}},
doctors AS {{load_dim_doctors}},
hospitals AS {{load_dim_hospitals}},
insurers AS {{load_dim_insurance}},
facts AS (
    SELECT s.*,
           (SELECT coalesce(min(patient_id), -1) FROM patients p
            WHERE lower(rtrim(p.patient_source_id, ' '))
                = lower(rtrim(concat_ws('_', s.patient_name, s.gender, s.blood_type), ' ')))
               AS patient_id,
           (SELECT coalesce(min(doctor_id), -1) FROM doctors
            WHERE lower(rtrim(doctor_name, ' ')) = lower(rtrim(s.doctor, ' '))) AS doctor_id,
           (SELECT coalesce(min(hospital_id), -1) FROM hospitals
            WHERE lower(rtrim(hospital_name, ' ')) = lower(rtrim(s.hospital, ' '))) AS hospital_id,
           (SELECT coalesce(min(insurance_id), -1) FROM insurers i
            WHERE lower(rtrim(i.insurance_provider, ' ')) = lower(rtrim(s.insurance_provider, ' ')))
               AS insurance_id
    FROM {{unseen_admissions}} s
)
SELECT source_admission_id, admission_id, patient_id, doctor_id, hospital_id, insurance_id,
       patient_source_id, doctor_name, hospital_name, insurers.insurance_provider,
       date_of_admission AS admission_date, discharge_date, age AS age_at_admission, admission_type,
       medication, test_results, room_number, billing_amount, medical_condition,
       greatest(coalesce(discharge_date - date_of_admission, 0), 0)::INTEGER AS length_of_stay
FROM facts
LEFT JOIN patients USING (patient_id)
LEFT JOIN doctors USING (doctor_id)
LEFT JOIN hospitals USING (hospital_id)
LEFT JOIN insurers USING (insurance_id)
