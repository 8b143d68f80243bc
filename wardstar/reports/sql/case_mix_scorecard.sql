WITH cases AS (
    SELECT *, year(discharge_date)::INTEGER AS discharge_year,
           discharge_date - admission_date AS stay,
           CASE WHEN age_at_admission >= 65 THEN 65 WHEN age_at_admission >= 40 THEN 40
                WHEN age_at_admission >= 18 THEN 18 WHEN age_at_admission >= 0 THEN 0 END AS band
    FROM {{discharge_outcomes}}
), compared AS (
    SELECT *, avg(stay) OVER kind AS usual_stay, avg(billing_amount) OVER kind AS usual_bill,
           avg(is_readmitted::INTEGER) OVER kind AS usual_return
    FROM cases
    WINDOW kind AS (PARTITION BY discharge_year, band, lower(medical_condition),
                                 lower(admission_type))
)
SELECT hospital_id, discharge_year, count(*) AS discharges,
       sum(stay)::BIGINT AS stay_days, sum(usual_stay) AS expected_stay_days,
       coalesce(sum(billing_amount), 0)::DECIMAL(22, 2) AS total_billing,
       coalesce(sum(usual_bill) FILTER (billing_amount IS NOT NULL), 0) AS expected_billing,
       count(*) FILTER (is_readmitted) AS readmitted, sum(usual_return) AS expected_readmitted
FROM compared
GROUP BY ALL
