WITH lines AS (
    SELECT line_id, batch_id, age, len(missing) = 0 AS complete, source_admission_id,
           (batch_id, patient_name, gender, blood_type, medical_condition, date_of_admission, doctor,
            hospital, insurance_provider, billing_amount, room_number, admission_type,
            discharge_date, medication, test_results, hospital_latitude, hospital_longitude)
               AS admission
    FROM {{keyed_lines}}
), compared AS (
    SELECT *,
           min(line_id) OVER (PARTITION BY admission, age) AS first_copy,
           first(line_id) OVER (PARTITION BY admission ORDER BY age NULLS LAST, line_id) AS kept
    FROM lines
)
SELECT line_id, batch_id,
       CASE WHEN line_id <> first_copy THEN 'duplicate'
            WHEN NOT complete THEN 'incomplete'
            WHEN line_id <> kept THEN 'age_merged'
            ELSE 'kept' END AS fate,
       CASE WHEN complete THEN kept END AS kept_line_id,
       CASE WHEN complete THEN source_admission_id END AS source_admission_id
FROM compared
