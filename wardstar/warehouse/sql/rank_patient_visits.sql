SELECT source_admission_id,
       lower(rtrim(patient_name || '_' || gender || '_' || blood_type, ' ')) AS patient_key,
       date_of_admission,
       row_number() OVER (PARTITION BY patient_key
                          ORDER BY date_of_admission DESC NULLS LAST, source_admission_id) AS visit_rank
FROM staging_admissions
WHERE patient_key IS NOT NULL
