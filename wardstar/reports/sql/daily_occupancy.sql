SELECT hospital_id, night_date, count(*) AS occupied_beds FROM {{occupied_nights}} GROUP BY ALL
