-- Every raw line with its 17 fields cleaned and typed. `overflowing` names the numbers that were
-- too large for their type, and `missing` the needed fields that are null.
WITH trimmed AS (
    SELECT line_id, batch_id, received_at,
           regexp_replace(
               CASE WHEN COLUMNS(* EXCLUDE (line_id, batch_id, received_at)) NOT IN {{missing_markers}}
                    THEN COLUMNS(* EXCLUDE (line_id, batch_id, received_at)) END,
               '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM (SELECT * REPLACE (translate(billing_amount, '$,', '') AS billing_amount) FROM raw_admissions)
), reduced AS (
    SELECT line_id, batch_id, received_at, gender, blood_type, medical_condition, hospital,
           insurance_provider, room_number, admission_type, medication, test_results,
           array_to_string(list_transform(
               regexp_extract_all(
                   regexp_replace(COLUMNS('patient_name|doctor'), '(?i)^(mr|dr)\.[\t-\r\x85\pZ]*', ''),
                   '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
               lambda run: upper(run[1]) || lower(run[2:])), ''),
           nullif(regexp_extract(COLUMNS('^age|amount|itude'),
                                 '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'), ''),
           try_strptime(regexp_extract(COLUMNS('date'), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}$'),
                        '%d-%m-%y')::DATE
    FROM trimmed
), typed AS (
    SELECT line_id, batch_id, received_at, patient_name,
           TRY_CAST(trunc(TRY_CAST(r.age AS DECIMAL(38, 20))) AS INTEGER) AS age,
           gender, blood_type, medical_condition, date_of_admission, doctor, hospital,
           insurance_provider,
           TRY_CAST(round(abs(TRY_CAST(r.billing_amount AS DECIMAL(38, 20))), 2) AS DECIMAL(12, 2))
               AS billing_amount,
           room_number, admission_type, discharge_date, medication, test_results,
           TRY_CAST(round(TRY_CAST(COLUMNS('itude') AS DECIMAL(38, 20)), 6) AS DECIMAL(12, 6)),
           r AS as_text
    FROM reduced r
)
SELECT * EXCLUDE (as_text),
       list_where(
           ['age', 'billing_amount', 'hospital_latitude', 'hospital_longitude'],
           [age IS NULL AND as_text.age IS NOT NULL,
            billing_amount IS NULL AND as_text.billing_amount IS NOT NULL,
            hospital_latitude IS NULL AND as_text.hospital_latitude IS NOT NULL,
            hospital_longitude IS NULL AND as_text.hospital_longitude IS NOT NULL]
       ) AS overflowing,
       list_where(
           ['patient_name', 'gender', 'blood_type', 'medical_condition', 'date_of_admission',
            'doctor', 'hospital', 'insurance_provider', 'billing_amount', 'room_number',
            'admission_type', 'discharge_date', 'medication', 'test_results', 'hospital_latitude',
            'hospital_longitude'],
           [patient_name IS NULL, gender IS NULL, blood_type IS NULL, medical_condition IS NULL,
            date_of_admission IS NULL, doctor IS NULL, hospital IS NULL, insurance_provider IS NULL,
            billing_amount IS NULL, room_number IS NULL, admission_type IS NULL,
            discharge_date IS NULL, medication IS NULL, test_results IS NULL,
            hospital_latitude IS NULL, hospital_longitude IS NULL]
       ) AS missing
FROM typed
