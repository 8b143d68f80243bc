WITH stored (table_name, id, name) AS (
    SELECT 'dim_patients', patient_id, patient_source_id FROM dim_patients
    UNION ALL SELECT 'dim_doctors', doctor_id, doctor_name FROM dim_doctors
    UNION ALL SELECT 'dim_hospitals', hospital_id, hospital_name FROM dim_hospitals
    UNION ALL SELECT 'dim_insurance', insurance_id, insurance_provider FROM dim_insurance
), members AS (
    SELECT *, false AS is_added FROM stored
    UNION ALL
    SELECT table_name, -1, 'Unknown', true
    FROM unnest(['dim_patients', 'dim_doctors', 'dim_hospitals', 'dim_insurance']) star (table_name)
    WHERE table_name NOT IN (SELECT table_name FROM stored WHERE id = -1)
), ranked AS (
    SELECT table_name, id, is_added,
           name IS NULL OR 1 = row_number() OVER (PARTITION BY table_name, lower(rtrim(name, ' '))
                                                  ORDER BY id <> -1, id) AS stays
    FROM members
), marked AS (
    SELECT table_name, is_added, stays, false AS moves FROM ranked
    UNION ALL
    SELECT 'fact_admissions', false,
           admission_id = min(admission_id)
               OVER (PARTITION BY lower(rtrim(source_admission_id, ' '))),
           patient_id NOT IN (SELECT id FROM ranked WHERE stays AND table_name = 'dim_patients')
           OR doctor_id NOT IN (SELECT id FROM ranked WHERE stays AND table_name = 'dim_doctors')
           OR hospital_id NOT IN (SELECT id FROM ranked WHERE stays AND table_name = 'dim_hospitals')
           OR insurance_id NOT IN (SELECT id FROM ranked WHERE stays AND table_name = 'dim_insurance')
    FROM fact_admissions
)
SELECT table_name, count(*) FILTER (NOT is_added) AS rows_before,
       count(*) FILTER (NOT stays) AS removed,
       count(*) FILTER (stays AND moves) AS repointed, count(*) FILTER (stays) AS rows_after
FROM (VALUES ('fact_admissions'), ('dim_patients'), ('dim_doctors'), ('dim_hospitals'),
             ('dim_insurance')) star (table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
