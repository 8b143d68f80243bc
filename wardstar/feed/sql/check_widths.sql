WITH lines AS (
    SELECT *, patient_name || '_' || gender || '_' || blood_type AS patient_source_id,
           list_has_all(overflowing, missing) AS blocking
    FROM {{cleaned_lines}}
), limits (field_name, width) AS (
    VALUES ('patient_name', 255), ('gender', 20), ('blood_type', 10), ('medical_condition', 100),
           ('doctor', 255), ('hospital', 255), ('insurance_provider', 255), ('room_number', 50),
           ('admission_type', 100), ('medication', 100), ('test_results', 100),
           ('patient_source_id', 255)
), texts AS (
    UNPIVOT lines
    ON patient_name, gender, blood_type, medical_condition, doctor, hospital, insurance_provider,
       room_number, admission_type, medication, test_results, patient_source_id
    INTO NAME field_name VALUE text
)
SELECT line_id, field_name, batch_id, 'too_long' AS problem, length(text)::INTEGER AS text_length,
       blocking
FROM texts JOIN limits USING (field_name)
WHERE length(text) > width
UNION ALL
SELECT line_id, unnest(overflowing), batch_id, 'overflow', NULL, blocking FROM lines
