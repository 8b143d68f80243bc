-- Every cleaned line with its business key.
SELECT *,
       sha256(concat(patient_name, '|', date_of_admission, '|', doctor, '|', hospital, '|',
                     medical_condition, '|', regexp_replace(billing_amount::VARCHAR, '0$', ''), '|',
                     room_number)) AS source_admission_id
FROM {{cleaned_lines}}
