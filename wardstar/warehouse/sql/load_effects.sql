-- Per table of the star, its size and highest id before and after loading the staged batch.
WITH after_load (table_name, id, change_type) AS (
    SELECT 'fact_admissions', admission_id, 'unchanged' FROM fact_admissions
    UNION ALL SELECT 'fact_admissions', admission_id, 'inserted' FROM {{unseen_admissions}}
    UNION ALL SELECT 'dim_patients', patient_id, change_type FROM {{load_dim_patients}}
    UNION ALL SELECT 'dim_doctors', doctor_id, if(is_new, 'inserted', 'unchanged')
              FROM {{load_dim_doctors}}
    UNION ALL SELECT 'dim_hospitals', hospital_id, if(is_new, 'inserted', 'unchanged')
              FROM {{load_dim_hospitals}}
    UNION ALL SELECT 'dim_insurance', insurance_id, if(is_new, 'inserted', 'unchanged')
              FROM {{load_dim_insurance}}
)
SELECT table_name,
       count(id) FILTER (change_type <> 'inserted') AS rows_before,
       max(id) FILTER (change_type <> 'inserted') AS max_id_before,
       count(id) FILTER (change_type = 'inserted') AS inserted,
       count(id) FILTER (change_type = 'updated') AS updated,
       count(id) AS rows_after, max(id) AS max_id_after
FROM unnest(['fact_admissions', 'dim_patients', 'dim_doctors', 'dim_hospitals', 'dim_insurance'])
     star (table_name)
LEFT JOIN after_load USING (table_name)
GROUP BY table_name
