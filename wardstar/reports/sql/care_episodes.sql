WITH covered AS (
    SELECT *, admission_date + stay AS last_day FROM {{stays}} WHERE patient_id <> -1
), starts AS (
    SELECT DISTINCT patient_id, admission_date AS episode_start
    FROM covered c
    WHERE NOT EXISTS (FROM covered earlier
                      WHERE earlier.patient_id = c.patient_id
                        AND earlier.admission_date < c.admission_date
                        AND earlier.last_day >= c.admission_date)
)
SELECT c.patient_id, episode_start, max(last_day) AS episode_end,
       (max(last_day) - episode_start)::INTEGER AS episode_days, count(*) AS admissions,
       count(DISTINCT hospital_id) AS hospitals, sum(billing_amount)::DECIMAL(22, 2) AS total_billing
FROM covered c ASOF JOIN starts s ON c.patient_id = s.patient_id AND admission_date >= episode_start
GROUP BY c.patient_id, episode_start
