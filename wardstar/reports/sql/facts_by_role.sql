-- Every fact on its admission date, and on its discharge date if it has one.
SELECT 'admission' AS date_role, admission_date AS day, * FROM fact_admissions
UNION ALL
SELECT 'discharge', discharge_date, * FROM fact_admissions WHERE discharge_date IS NOT NULL
