SELECT hospital_id, room_number, count(*) AS shared_nights, min(night_date) AS first_shared_night,
       max(patients) AS max_patients
FROM (
    SELECT hospital_id, room_number, night_date, count(DISTINCT patient_id) AS patients
    FROM {{occupied_nights}}
    WHERE hospital_id <> -1 AND patient_id <> -1 AND room_number IS NOT NULL
    GROUP BY ALL
)
WHERE patients > 1
GROUP BY ALL
