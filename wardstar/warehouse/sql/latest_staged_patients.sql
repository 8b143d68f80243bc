-- Each staged patient's latest row, and their number of rows.
SELECT *, count(*) OVER (PARTITION BY patient_key) AS admissions
FROM (
    SELECT *, patient_name || '_' || gender || '_' || blood_type AS source_id,
           lower(rtrim(source_id, ' ')) AS patient_key
    FROM staging_admissions
)
WHERE patient_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_key ORDER BY date_of_admission DESC NULLS LAST, source_admission_id) = 1
