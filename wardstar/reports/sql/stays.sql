-- Every fact with its length of stay.
SELECT *, greatest(coalesce(discharge_date, admission_date) - admission_date, 0)::INTEGER AS stay
FROM fact_admissions
