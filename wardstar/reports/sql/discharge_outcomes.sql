-- Every discharge of a known patient, and whether an admission follows within 30 days.
SELECT *, EXISTS (FROM fact_admissions later
                  WHERE later.patient_id = f.patient_id
                    AND later.admission_date - f.discharge_date BETWEEN 1 AND 30) AS is_readmitted
FROM fact_admissions f
WHERE patient_id <> -1 AND discharge_date >= admission_date
