WITH added AS (
    SELECT (SELECT coalesce(min(hospital_id), -1) FROM dim_hospitals
            WHERE lower(rtrim(hospital_name, ' ')) = lower(rtrim(hospital, ' '))) AS hospital_id,
           date_of_admission + unnest(range(discharge_date - date_of_admission))::INTEGER
               AS night_date
    FROM {{unseen_admissions}}
)
SELECT hospital_id, night_date, count(*) AS added_beds,
       count(*) + coalesce(any_value(stored.occupied_beds), 0) AS occupied_beds
FROM added LEFT JOIN {{daily_occupancy}} stored USING (hospital_id, night_date)
GROUP BY hospital_id, night_date
