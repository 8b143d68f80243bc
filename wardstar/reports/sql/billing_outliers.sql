WITH billed AS (
    SELECT admission_id, hospital_id, lower(medical_condition) AS medical_condition, billing_amount
    FROM fact_admissions
    WHERE billing_amount IS NOT NULL
), quartiles AS (
    SELECT medical_condition,
           list(billing_amount ORDER BY billing_amount)[(count(*) + 3) // 4] AS lower_quartile,
           list(billing_amount ORDER BY billing_amount)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM billed
    GROUP BY medical_condition
)
SELECT b.*, lower_quartile, upper_quartile
FROM billed b JOIN quartiles q ON b.medical_condition IS NOT DISTINCT FROM q.medical_condition
WHERE billing_amount > upper_quartile + 3 * (upper_quartile - lower_quartile)
