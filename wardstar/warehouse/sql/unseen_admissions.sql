-- The staged rows that become facts, each with its new id.
SELECT *,
       (SELECT coalesce(max(admission_id), 0) FROM fact_admissions WHERE admission_id > 0)
           + row_number() OVER (ORDER BY source_admission_id) AS admission_id
FROM staging_admissions ANTI JOIN fact_admissions USING (source_admission_id)
WHERE date_of_admission IS NOT NULL
