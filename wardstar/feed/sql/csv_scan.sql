SELECT file_id, record_no, nullif(COLUMNS(* EXCLUDE (file_id, record_no)), '')
FROM (
    SELECT file_id, record_no,
           cells[list_position(header, 'Name')] AS patient_name,
           cells[list_position(header, 'Age')] AS age,
           cells[list_position(header, 'Gender')] AS gender,
           cells[list_position(header, 'Blood Type')] AS blood_type,
           cells[list_position(header, 'Medical Condition')] AS medical_condition,
           cells[list_position(header, 'Date of Admission')] AS date_of_admission,
           cells[list_position(header, 'Doctor')] AS doctor,
           cells[list_position(header, 'Hospital')] AS hospital,
           cells[list_position(header, 'Insurance Provider')] AS insurance_provider,
           cells[list_position(header, 'Billing Amount')] AS billing_amount,
           cells[list_position(header, 'Room Number')] AS room_number,
           cells[list_position(header, 'Admission Type')] AS admission_type,
           cells[list_position(header, 'Discharge Date')] AS discharge_date,
           cells[list_position(header, 'Medication')] AS medication,
           cells[list_position(header, 'Test Results')] AS test_results,
           cells[list_position(header, 'Hospital Latitude')] AS hospital_latitude,
           cells[list_position(header, 'Hospital Longitude')] AS hospital_longitude
    FROM {{readable_records}}
    WHERE record_no > 0
)
