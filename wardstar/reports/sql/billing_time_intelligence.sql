WITH billed AS (
    SELECT date_role, hospital_id, date_trunc('month', day)::DATE AS month_start,
           sum(billing_amount) AS billing
    FROM {{facts_by_role}}
    GROUP BY ALL
), months AS (
    SELECT date_role, hospital_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM billed
    GROUP BY date_role, hospital_id
), series AS (
    SELECT date_role, hospital_id, month_start, coalesce(billing, 0)::DECIMAL(22, 2) AS billing
    FROM months LEFT JOIN billed USING (date_role, hospital_id, month_start)
)
SELECT *,
       (sum(billing) OVER (PARTITION BY date_role, hospital_id, year(month_start)
                           ORDER BY month_start))::DECIMAL(22, 2) AS ytd_billing,
       lag(billing) OVER in_order AS prior_month_billing,
       lag(billing, 12) OVER in_order AS prior_year_billing,
       billing::DOUBLE / nullif(prior_year_billing, 0)::DOUBLE AS yoy_ratio
FROM series
WINDOW in_order AS (PARTITION BY date_role, hospital_id ORDER BY month_start)
