WITH loaded AS MATERIALIZED {{loaded_rows}},
-- Each spelling of a key in a batch, with what decides among the spellings of that batch.
mentions (table_name, spelling, batch_id, day, tie_break) AS (
    SELECT 'fact_admissions', source_admission_id, batch_id, NULL::DATE, '' FROM loaded
    UNION ALL SELECT 'dim_patients', source_id, batch_id, date_of_admission, source_admission_id
              FROM loaded
    UNION ALL SELECT 'dim_doctors', doctor, batch_id, NULL, doctor FROM loaded
    UNION ALL SELECT 'dim_hospitals', hospital, batch_id, NULL, hospital FROM loaded
    UNION ALL SELECT 'dim_insurance', insurance_provider, batch_id, NULL, insurance_provider
              FROM loaded
), stored (table_name, key_text) AS (
    SELECT 'fact_admissions', source_admission_id FROM fact_admissions
    UNION ALL SELECT 'dim_patients', lower(rtrim(patient_source_id, ' ')) FROM dim_patients
    UNION ALL SELECT 'dim_doctors', lower(rtrim(doctor_name, ' ')) FROM dim_doctors
    UNION ALL SELECT 'dim_hospitals', lower(rtrim(hospital_name, ' ')) FROM dim_hospitals
    UNION ALL SELECT 'dim_insurance', lower(rtrim(insurance_provider, ' ')) FROM dim_insurance
), unseen AS (
    SELECT *, batch_id = (SELECT min(batch_id) FROM loaded) AS is_withdrawn
    FROM (SELECT *, lower(rtrim(spelling, ' ')) AS key_text FROM mentions WHERE spelling <> '')
    ANTI JOIN stored USING (table_name, key_text)
), heirs AS (
    SELECT table_name, key_text, batch_id, spelling FROM unseen WHERE NOT is_withdrawn
    QUALIFY row_number() OVER (PARTITION BY table_name, key_text
                               ORDER BY batch_id, day DESC, tie_break) = 1
), insurers (insurer_key, name) AS (
    SELECT lower(rtrim(insurance_provider, ' ')), arg_min(insurance_provider, insurance_id)
    FROM dim_insurance GROUP BY ALL
    UNION ALL SELECT key_text, spelling FROM heirs WHERE table_name = 'dim_insurance'
), heir_rows AS (
    SELECT 'fact_admissions' AS table_name, source_admission_id AS key_text, batch_id,
           discharge_date, age, medication,
           coalesce(name, (SELECT insurance_provider FROM dim_insurance WHERE insurance_id = -1))
               AS insurance_provider
    FROM loaded LEFT JOIN insurers USING (insurer_key)
)
SELECT table_name, key_text, batch_id AS heir_batch_id, spelling AS stored_key, discharge_date,
       age AS age_at_admission, medication, insurance_provider
FROM (SELECT DISTINCT table_name, key_text FROM unseen WHERE is_withdrawn)
LEFT JOIN heirs USING (table_name, key_text)
LEFT JOIN heir_rows USING (table_name, key_text, batch_id)
