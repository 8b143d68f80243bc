WITH named (patient, insurer, day) AS (
    SELECT patient_source_id, insurance_provider, admission_date
    FROM fact_admissions
    JOIN dim_patients USING (patient_id) JOIN dim_insurance USING (insurance_id)
    UNION ALL
    SELECT patient_name || '_' || gender || '_' || blood_type, insurance_provider, date_of_admission
    FROM {{unseen_admissions}}
), days AS (
    SELECT lower(rtrim(patient, ' ')) AS patient_key, day,
           min(lower(rtrim(insurer, ' '))) AS insurer_key, count(*) AS admissions
    FROM named
    WHERE patient_key NOT IN ('', 'unknown') AND lower(rtrim(insurer, ' ')) NOT IN ('', 'unknown')
    GROUP BY ALL
), runs AS (
    SELECT patient_key, insurer_key, min(day) AS valid_from, sum(admissions)::BIGINT AS admissions
    FROM (
        SELECT *, row_number() OVER (PARTITION BY patient_key ORDER BY day)
                  - row_number() OVER (PARTITION BY patient_key, insurer_key ORDER BY day) AS island
        FROM days
    )
    GROUP BY patient_key, insurer_key, island
)
SELECT patient_key, (row_number() OVER in_turn)::INTEGER AS version_no, insurer_key, valid_from,
       lead(valid_from) OVER in_turn AS valid_to, admissions
FROM runs
WINDOW in_turn AS (PARTITION BY patient_key ORDER BY valid_from)
