WITH loaded AS MATERIALIZED {{loaded_rows}},
patients AS (
    SELECT patient_key,
           first(source_id ORDER BY batch_id, date_of_admission DESC, source_admission_id)
               AS patient_source_id,
           first(gender ORDER BY batch_id DESC, date_of_admission DESC, source_admission_id) AS gender
    FROM loaded GROUP BY patient_key
), doctors AS (
    SELECT doctor_key, first(doctor ORDER BY batch_id, doctor) AS name
    FROM loaded WHERE doctor_key NOT IN ('', 'unknown') GROUP BY doctor_key
), hospitals AS (
    SELECT hospital_key, first(hospital ORDER BY batch_id, hospital) AS name,
           first(hospital_latitude ORDER BY batch_id, hospital_latitude) AS latitude
    FROM loaded WHERE hospital_key NOT IN ('', 'unknown') GROUP BY hospital_key
), insurers AS (
    SELECT insurer_key, first(insurance_provider ORDER BY batch_id, insurance_provider) AS name
    FROM loaded WHERE insurer_key NOT IN ('', 'unknown') GROUP BY insurer_key
)
SELECT source_admission_id, row_number() OVER (ORDER BY batch_id, source_admission_id) AS admission_id,
       batch_id, date_of_admission AS admission_date, discharge_date, age AS age_at_admission,
       billing_amount, medication, length_of_stay, patient_source_id, patients.gender,
       coalesce(doctors.name, 'Unknown') AS doctor_name,
       coalesce(hospitals.name, 'Unknown') AS hospital_name,
       coalesce(latitude, 0)::DECIMAL(12, 6) AS hospital_latitude,
       coalesce(insurers.name, 'Unknown') AS insurance_provider
FROM loaded
JOIN patients USING (patient_key)
LEFT JOIN doctors USING (doctor_key)
LEFT JOIN hospitals USING (hospital_key)
LEFT JOIN insurers USING (insurer_key)
WHERE is_first
