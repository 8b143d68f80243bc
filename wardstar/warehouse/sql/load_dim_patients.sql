SELECT coalesce(p.patient_id,
                (SELECT coalesce(max(patient_id), 0) FROM dim_patients WHERE patient_id > 0)
                    + row_number() OVER (PARTITION BY p.patient_id ORDER BY patient_key))
           AS patient_id,
       coalesce(p.patient_source_id, w.source_id) AS patient_source_id,
       coalesce(w.patient_name, p.patient_name) AS patient_name,
       coalesce(w.gender, p.gender) AS gender,
       coalesce(w.blood_type, p.blood_type) AS blood_type,
       CASE WHEN p.patient_id IS NULL THEN 'inserted'
            WHEN patient_key IS NULL THEN 'unchanged'
            WHEN w.patient_name = p.patient_name AND w.gender = p.gender
                 AND w.blood_type = p.blood_type THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM dim_patients p
FULL JOIN {{latest_staged_patients}} w ON patient_key = lower(rtrim(patient_source_id, ' '))
