-- The files' records stand in for `raw_admissions`, so that the statements on lines apply to them.
WITH raw_admissions AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS line_id, file_id AS batch_id,
           NULL::TIMESTAMP AS received_at, * EXCLUDE (file_id, record_no)
    FROM {{csv_scan}}
), shapes AS MATERIALIZED {{conform_to_schema}},
lines AS MATERIALIZED (
    SELECT l.*, file_id, missing_optional
    FROM {{keyed_lines}} l JOIN shapes ON file_id = batch_id
), clean AS (
    SELECT DISTINCT * EXCLUDE (line_id, age, overflowing) FROM lines
    WHERE len(missing) = missing_optional
), blocked AS (
    SELECT file_id FROM lines
    WHERE line_id IN (SELECT line_id FROM {{check_widths}})
      AND len(missing) - len(list_intersect(missing, overflowing)) = missing_optional
), verdicts AS (
    SELECT file_id, received_at,
           CASE WHEN status <> 'ok' THEN status
                WHEN file_id IN (FROM blocked) THEN 'too_wide'
                WHEN file_id NOT IN (SELECT file_id FROM clean) THEN 'empty'
                WHEN file_id IN (SELECT file_id FROM clean GROUP BY file_id, source_admission_id
                                 HAVING count(*) > 1) THEN 'key_conflict'
                ELSE 'loaded' END AS status
    FROM shapes JOIN upload_files USING (file_id)
), staged_rows AS (
    SELECT file_id, billing_amount,
           row_number() OVER (PARTITION BY source_admission_id ORDER BY v.received_at, file_id) = 1
               AND source_admission_id NOT IN (SELECT source_admission_id FROM fact_admissions)
               AS is_new
    FROM clean JOIN verdicts v USING (file_id)
    WHERE status = 'loaded'
)
SELECT file_id, status, count(is_new) AS staged, count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT is_new) AS skipped,
       coalesce(sum(billing_amount) FILTER (is_new), 0)::DECIMAL(22, 2) AS inserted_billing
FROM verdicts LEFT JOIN staged_rows USING (file_id)
GROUP BY ALL
