SELECT source_admission_id, batch_id, date_of_admission AS admission_date, discharge_date,
       age AS age_at_admission, billing_amount, medication, length_of_stay
FROM {{loaded_rows}} ANTI JOIN fact_admissions USING (source_admission_id)
WHERE is_first
