WITH loaded AS MATERIALIZED {{loaded_rows}},
events (batch_id, kind) AS (
    SELECT batch_id, 'staged' FROM loaded
    UNION ALL
    SELECT batch_id, 'fact' FROM loaded ANTI JOIN fact_admissions USING (source_admission_id)
    WHERE is_first
    UNION ALL
    SELECT min(batch_id), 'patient'
    FROM loaded ANTI JOIN dim_patients ON patient_key = lower(rtrim(patient_source_id, ' '))
    GROUP BY patient_key
    UNION ALL
    SELECT min(batch_id), 'doctor'
    FROM loaded ANTI JOIN dim_doctors ON doctor_key = lower(rtrim(doctor_name, ' '))
    WHERE doctor_key <> '' GROUP BY doctor_key
    UNION ALL
    SELECT min(batch_id), 'hospital'
    FROM loaded ANTI JOIN dim_hospitals ON hospital_key = lower(rtrim(hospital_name, ' '))
    WHERE hospital_key <> '' GROUP BY hospital_key
    UNION ALL
    SELECT min(batch_id), 'insurer'
    FROM loaded ANTI JOIN dim_insurance i ON insurer_key = lower(rtrim(i.insurance_provider, ' '))
    WHERE insurer_key <> '' GROUP BY insurer_key
)
SELECT batch_id, status, lines_read,
       count(*) FILTER (kind = 'staged') AS staged,
       count(*) FILTER (kind = 'fact') AS inserted,
       staged - inserted AS skipped,
       count(*) FILTER (kind = 'patient') AS new_patients,
       count(*) FILTER (kind = 'doctor') AS new_doctors,
       count(*) FILTER (kind = 'hospital') AS new_hospitals,
       count(*) FILTER (kind = 'insurer') AS new_insurers
FROM {{batch_verdicts}} LEFT JOIN events USING (batch_id)
GROUP BY batch_id, status, lines_read
