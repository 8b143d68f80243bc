SELECT h.*, count(admission_id) AS admissions,
       count(DISTINCT patient_id) FILTER (patient_id <> -1) AS patients,
       coalesce(sum(billing_amount), 0)::DECIMAL(22, 2) AS total_billing,
       coalesce(sum(stay), 0)::BIGINT AS stay_days
FROM dim_hospitals h LEFT JOIN {{stays}} USING (hospital_id)
WHERE hospital_id <> -1
  AND hospital_latitude BETWEEN 25 AND 48 AND hospital_longitude BETWEEN -100 AND -70
GROUP BY ALL
