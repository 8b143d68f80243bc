WITH shapes AS (
    SELECT file_id, max(record_no) AS record_count,
           len(list_filter(
               ['Name', 'Age', 'Medical Condition', 'Date of Admission', 'Doctor', 'Hospital',
                'Billing Amount', 'Room Number', 'Discharge Date'],
               lambda name: NOT list_contains(header, name)))::INTEGER AS missing_required,
           len(list_filter(
               ['Gender', 'Blood Type', 'Insurance Provider', 'Admission Type', 'Medication',
                'Test Results', 'Hospital Latitude', 'Hospital Longitude'],
               lambda name: NOT list_contains(header, name)))::INTEGER AS missing_optional,
           (len(header) - (17 - missing_required - missing_optional))::INTEGER AS unknown_columns
    FROM {{readable_records}}
    GROUP BY file_id, header
)
SELECT file_id,
       CASE WHEN record_count IS NULL THEN 'unreadable'
            WHEN missing_required > 0 THEN 'missing_column'
            WHEN record_count = 0 THEN 'empty'
            WHEN unknown_columns > 0 THEN 'unknown_column'
            ELSE 'ok' END AS status,
       record_count, missing_required, missing_optional, unknown_columns
FROM upload_files LEFT JOIN shapes USING (file_id)
