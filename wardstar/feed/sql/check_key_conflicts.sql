SELECT batch_id, source_admission_id, row_count,
       array_to_string(list_where(
           ['patient_name', 'age', 'gender', 'blood_type', 'medical_condition', 'date_of_admission',
            'doctor', 'hospital', 'insurance_provider', 'billing_amount', 'room_number',
            'admission_type', 'discharge_date', 'medication', 'test_results', 'hospital_latitude',
            'hospital_longitude'],
           [*COLUMNS(* EXCLUDE (batch_id, source_admission_id, row_count))]
       ), ',') AS differing_fields
FROM (
    SELECT batch_id, source_admission_id, count(*) AS row_count,
           count(DISTINCT [COLUMNS(* EXCLUDE (batch_id, source_admission_id))]) > 1
    FROM {{clean_admissions}}
    GROUP BY batch_id, source_admission_id
)
WHERE row_count > 1
