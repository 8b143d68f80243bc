SELECT patient_id, count(*) AS admissions, min(born) AS earliest_birth_year,
       max(born) AS latest_birth_year,
       count(DISTINCT admission_date) FILTER (ages_that_day > 1) AS same_day_conflicts
FROM (
    SELECT *, year(admission_date) - age_at_admission AS born,
           count(DISTINCT age_at_admission) OVER (PARTITION BY patient_id, admission_date)
               AS ages_that_day
    FROM fact_admissions
    WHERE patient_id <> -1 AND age_at_admission IS NOT NULL
)
GROUP BY patient_id
HAVING max(born) - min(born) >= 2
