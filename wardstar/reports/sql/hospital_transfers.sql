SELECT from_hospital_id, hospital_id AS to_hospital_id, count(*) AS transfers,
       count(DISTINCT patient_id) AS patients,
       coalesce(sum(billing_amount), 0)::DECIMAL(22, 2) AS receiving_billing
FROM (
    SELECT *, lag(hospital_id) OVER in_order AS from_hospital_id,
           admission_date - lag(discharge_date) OVER in_order AS gap
    FROM fact_admissions
    WHERE patient_id <> -1 AND hospital_id <> -1
    WINDOW in_order AS (PARTITION BY patient_id ORDER BY admission_date, admission_id)
)
WHERE from_hospital_id <> hospital_id AND gap IN (0, 1)
GROUP BY ALL
