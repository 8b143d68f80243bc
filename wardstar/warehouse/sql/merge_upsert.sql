WITH dated AS (FROM staging_admissions WHERE date_of_admission IS NOT NULL)
SELECT admission_id, source_admission_id, admission_date, billing_amount, discharge_date,
       age_at_admission, medication, test_results, 'unchanged' AS change_type
FROM fact_admissions ANTI JOIN dated USING (source_admission_id)
UNION ALL
SELECT admission_id, source_admission_id, admission_date, f.billing_amount, s.discharge_date, s.age,
       s.medication, s.test_results,
       if((f.discharge_date, f.age_at_admission, f.medication, f.test_results)
          IS DISTINCT FROM (s.discharge_date, s.age, s.medication, s.test_results),
          'updated', 'unchanged')
FROM fact_admissions f JOIN dated s USING (source_admission_id)
UNION ALL
SELECT admission_id, source_admission_id, date_of_admission, billing_amount, discharge_date, age,
       medication, test_results, 'inserted'
FROM {{unseen_admissions}}
