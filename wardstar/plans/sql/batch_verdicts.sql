-- Each batch's line count, and whether the standard load accepts it.
SELECT batch_id,
       CASE WHEN batch_id IN (SELECT batch_id FROM {{check_widths}} WHERE blocking) THEN 'too_wide'
            WHEN clean_rows IS NULL THEN 'empty'
            WHEN keys < clean_rows THEN 'key_conflict'
            ELSE 'loaded' END AS status,
       lines_read
FROM (SELECT batch_id, count(*) AS lines_read FROM raw_admissions GROUP BY batch_id)
LEFT JOIN (
    SELECT batch_id, count(*) AS clean_rows, count(DISTINCT source_admission_id) AS keys
    FROM {{clean_admissions}}
    GROUP BY batch_id
) USING (batch_id)
