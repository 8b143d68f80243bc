SELECT source_admission_id, admission_id FROM {{unseen_admissions}}
