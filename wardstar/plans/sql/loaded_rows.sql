-- The clean rows of the accepted batches, with their members' match keys, and whether each is the
-- first to bring its business key.
SELECT *, batch_id = min(batch_id) OVER (PARTITION BY source_admission_id) AS is_first,
       greatest(discharge_date - date_of_admission, 0)::INTEGER AS length_of_stay,
       patient_name || '_' || gender || '_' || blood_type AS source_id,
       lower(source_id) AS patient_key, lower(doctor) AS doctor_key,
       lower(hospital) AS hospital_key, lower(insurance_provider) AS insurer_key
FROM {{clean_admissions}}
WHERE batch_id IN (SELECT batch_id FROM {{batch_verdicts}} WHERE status = 'loaded')
