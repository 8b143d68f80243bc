SELECT coalesce(nullif(lower(hospital), ''), 'unknown') AS hospital_key,
       date_trunc('month', date_of_admission)::DATE AS month_start, count(*) AS admissions,
       sum(billing_amount)::DECIMAL(22, 2) AS total_billing
FROM (SELECT DISTINCT ON (source_admission_id) * FROM {{clean_admissions}})
ANTI JOIN fact_admissions USING (source_admission_id)
GROUP BY ALL
