SELECT *, admissions - discharges AS net_change,
       (sum(admissions - discharges) OVER (PARTITION BY hospital_id ORDER BY month_start))::BIGINT
           AS running_net
FROM (
    SELECT hospital_id, date_trunc('month', day)::DATE AS month_start,
           count(*) FILTER (date_role = 'admission') AS admissions,
           count(*) FILTER (date_role = 'discharge') AS discharges
    FROM {{facts_by_role}}
    GROUP BY ALL
)
