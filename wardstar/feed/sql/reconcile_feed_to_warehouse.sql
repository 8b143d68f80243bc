WITH sent AS (
    SELECT DISTINCT source_admission_id, date_of_admission, billing_amount FROM {{clean_admissions}}
), stored AS (
    SELECT source_admission_id, arg_min(admission_date, admission_id) AS admission_date
    FROM fact_admissions
    GROUP BY source_admission_id
)
SELECT date_trunc('month', coalesce(admission_date, date_of_admission))::DATE AS month_start,
       count(*) FILTER (admission_date IS NOT NULL AND date_of_admission IS NOT NULL) AS in_both,
       count(*) FILTER (admission_date IS NULL) AS feed_only,
       count(*) FILTER (date_of_admission IS NULL) AS stored_only,
       coalesce(sum(billing_amount) FILTER (admission_date IS NULL), 0)::DECIMAL(22, 2)
           AS feed_only_billing
FROM sent FULL JOIN stored USING (source_admission_id)
GROUP BY month_start
