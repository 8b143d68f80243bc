SELECT lower(medical_condition) AS medical_condition, lower(admission_type) AS admission_type,
       count(*) AS admissions, count(*) FILTER (discharge_date IS NULL) AS open_stays,
       avg(stay) AS mean_stay, median(stay)::DOUBLE AS median_stay,
       list(stay ORDER BY stay)[(9 * count(*) + 9) // 10] AS p90_stay,
       min(stay) AS min_stay, max(stay) AS max_stay
FROM {{stays}}
GROUP BY 1, 2
