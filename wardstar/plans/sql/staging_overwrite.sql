WITH last_good AS (SELECT max(batch_id) AS batch_id FROM {{batch_verdicts}} WHERE status = 'loaded')
SELECT * EXCLUDE (batch_id) FROM {{clean_admissions}} WHERE batch_id = (FROM last_good)
UNION ALL
SELECT * FROM staging_admissions WHERE (FROM last_good) IS NULL
