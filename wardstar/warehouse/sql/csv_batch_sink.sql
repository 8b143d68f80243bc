SELECT batch_no, count(*) AS line_count, sum(billing_amount)::DECIMAL(22, 2) AS total_billing,
       count(*) FILTER (discharge_date IS NULL) AS no_discharge,
       count(DISTINCT nullif(hospital_name, '')) AS hospitals,
       sum(coalesce(length(medication), 0))::BIGINT AS medication_chars
FROM (SELECT *, (row_number() OVER (ORDER BY admission_id) - 1) // 5000 + 1 AS batch_no
      FROM fact_admissions)
LEFT JOIN dim_hospitals USING (hospital_id)
GROUP BY batch_no
