SELECT hospital_id,
       (row_number() OVER (PARTITION BY hospital_id ORDER BY total_billing DESC, doctor_id))::INTEGER
           AS doctor_rank,
       * EXCLUDE (hospital_id)
FROM (
    SELECT hospital_id, doctor_id, doctor_name, count(*) AS admissions,
           coalesce(sum(billing_amount), 0)::DECIMAL(22, 2) AS total_billing, avg(stay) AS mean_stay
    FROM {{stays}} LEFT JOIN dim_doctors USING (doctor_id)
    WHERE doctor_id <> -1 AND hospital_id <> -1
    GROUP BY ALL
)
QUALIFY doctor_rank <= 5
