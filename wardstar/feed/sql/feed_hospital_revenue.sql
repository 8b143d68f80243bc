SELECT coalesce(nullif(lower(hospital), ''), 'unknown') AS hospital_key, count(*) AS admissions,
       sum(billing_amount)::DECIMAL(22, 2) AS total_billing,
       sum(greatest(discharge_date - date_of_admission, 0))::BIGINT AS stay_days
FROM (
    FROM {{clean_admissions}}
    QUALIFY row_number() OVER (PARTITION BY source_admission_id ORDER BY batch_id, discharge_date) = 1
)
GROUP BY hospital_key
