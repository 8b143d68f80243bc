SELECT grouping(gender, age_band, blood_type)::INTEGER AS rollup_level, gender, age_band, blood_type,
       count(*) AS admissions, sum(billing_amount)::DECIMAL(22, 2) AS total_billing
FROM (
    SELECT coalesce(lower(gender), 'unknown') AS gender,
           CASE WHEN age_at_admission IS NULL OR age_at_admission < 0 THEN 'unknown'
                WHEN age_at_admission < 18 THEN '0-17' WHEN age_at_admission < 40 THEN '18-39'
                WHEN age_at_admission < 65 THEN '40-64' ELSE '65+' END AS age_band,
           coalesce(upper(blood_type), 'UNKNOWN') AS blood_type, billing_amount
    FROM fact_admissions LEFT JOIN dim_patients USING (patient_id)
)
GROUP BY CUBE (gender, age_band, blood_type)
HAVING count(*) > 0
