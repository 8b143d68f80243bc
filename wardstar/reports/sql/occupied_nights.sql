-- One row per fact and night on which it occupies a bed.
SELECT hospital_id, room_number, patient_id,
       admission_date + unnest(range(stay))::INTEGER AS night_date
FROM {{stays}}
