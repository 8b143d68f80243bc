SELECT f.admission_id, patient_id, f.admission_date, earlier.admission_id AS prior_admission_id,
       (f.admission_date - earlier.discharge_date)::INTEGER AS gap_days
FROM fact_admissions f JOIN fact_admissions earlier USING (patient_id)
WHERE patient_id <> -1 AND earlier.discharge_date >= earlier.admission_date
  AND gap_days BETWEEN 1 AND 30
QUALIFY row_number() OVER (PARTITION BY f.admission_id ORDER BY gap_days, earlier.admission_id) = 1
