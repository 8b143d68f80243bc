SELECT *, admissions / sum(admissions) OVER hospital_year AS admission_share,
       total_billing::DOUBLE / nullif(sum(total_billing) OVER hospital_year, 0)::DOUBLE
           AS billing_share
FROM (
    SELECT hospital_id, year(admission_date)::INTEGER AS admission_year, insurance_id,
           insurance_provider, count(*) AS admissions,
           coalesce(sum(billing_amount), 0)::DECIMAL(22, 2) AS total_billing
    FROM fact_admissions LEFT JOIN dim_insurance USING (insurance_id)
    GROUP BY ALL
)
WINDOW hospital_year AS (PARTITION BY hospital_id, admission_year)
