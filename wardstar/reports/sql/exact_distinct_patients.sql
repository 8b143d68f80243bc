-- The true patient counts, against which the estimates are tested.
SELECT hospital_id, year(admission_date)::INTEGER AS admission_year, count(*) AS admissions,
       count(DISTINCT patient_id) AS patients
FROM fact_admissions
WHERE patient_id <> -1
GROUP BY CUBE (hospital_id, admission_year)
HAVING count(*) > 0
