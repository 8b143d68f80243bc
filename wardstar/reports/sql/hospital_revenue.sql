SELECT *, (rank() OVER (ORDER BY total_billing DESC))::INTEGER AS revenue_rank
FROM (
    SELECT hospital_id, hospital_name, count(*) AS admissions,
           coalesce(sum(billing_amount), 0)::DECIMAL(22, 2) AS total_billing,
           sum(stay)::BIGINT AS stay_days
    FROM {{stays}} LEFT JOIN dim_hospitals USING (hospital_id)
    GROUP BY ALL
)
