SELECT date_trunc('month', admission_date)::DATE AS month_start,
       lower(medical_condition) AS medical_condition, count(*) AS admissions,
       count(*) FILTER (is_added) AS added_admissions,
       coalesce(sum(billing_amount), 0)::DECIMAL(22, 2) AS total_billing,
       sum(greatest(coalesce(discharge_date - admission_date, 0), 0))::BIGINT AS stay_days
FROM (
    SELECT admission_date, discharge_date, medical_condition, billing_amount, false AS is_added
    FROM fact_admissions
    UNION ALL
    SELECT date_of_admission, discharge_date, medical_condition, billing_amount, true
    FROM {{unseen_admissions}}
)
GROUP BY 1, 2
