WITH facts AS MATERIALIZED (
    SELECT *, false AS is_new FROM fact_admissions
    UNION ALL BY NAME SELECT *, true AS is_new FROM {{load_fact_admissions}}
), table_rows (table_name, link, key, is_new) AS MATERIALIZED (
    SELECT 'staging_admissions', source_admission_id, source_admission_id, false
    FROM staging_admissions
    UNION ALL SELECT 'fact_admissions', source_admission_id, source_admission_id, is_new FROM facts
    UNION ALL SELECT 'dim_patients', patient_id::VARCHAR, patient_source_id,
                     change_type = 'inserted'
              FROM {{load_dim_patients}}
    UNION ALL SELECT 'dim_doctors', doctor_id::VARCHAR, doctor_name, is_new
              FROM {{load_dim_doctors}}
    UNION ALL SELECT 'dim_hospitals', hospital_id::VARCHAR, hospital_name, is_new
              FROM {{load_dim_hospitals}}
    UNION ALL SELECT 'dim_insurance', insurance_id::VARCHAR, insurance_provider, is_new
              FROM {{load_dim_insurance}}
), published AS (
    SELECT phase, table_name, phase = 'second' AS is_loaded
    FROM unnest(['first', 'failed', 'second']) phases (phase),
         unnest(['staging_admissions', 'fact_admissions', 'dim_patients', 'dim_doctors',
                 'dim_hospitals', 'dim_insurance']) tables (table_name)
), shown AS (
    SELECT phase, table_name, link, key
    FROM published JOIN table_rows USING (table_name) WHERE is_loaded OR NOT is_new
), pointers AS (
    SELECT phase, table_name, billing_amount, greatest(discharge_date - admission_date, 0) AS stay,
           CASE table_name WHEN 'dim_patients' THEN patient_id::VARCHAR
                WHEN 'dim_doctors' THEN doctor_id::VARCHAR
                WHEN 'dim_hospitals' THEN hospital_id::VARCHAR
                WHEN 'dim_insurance' THEN insurance_id::VARCHAR ELSE source_admission_id END AS link
    FROM published JOIN facts ON is_loaded OR NOT is_new
), sizes AS (
    SELECT phase, table_name, count(*) AS n, sum(length(key)) AS chars FROM shown GROUP BY ALL
), linked AS (
    SELECT phase, table_name, count(*) AS facts, sum(billing_amount) AS billing, sum(stay) AS days
    FROM pointers SEMI JOIN shown USING (phase, table_name, link) GROUP BY ALL
)
SELECT phase, table_name, coalesce(n, 0) AS row_count, coalesce(chars, 0)::BIGINT AS key_chars,
       coalesce(facts, 0) AS linked_facts, coalesce(billing, 0)::DECIMAL(22, 2) AS total_billing,
       coalesce(days, 0)::BIGINT AS stay_days
FROM published LEFT JOIN sizes USING (phase, table_name) LEFT JOIN linked USING (phase, table_name)
