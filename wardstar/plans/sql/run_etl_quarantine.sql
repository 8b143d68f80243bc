WITH lines AS MATERIALIZED (
    SELECT *, line_id IN (SELECT line_id FROM {{check_widths}}) AS is_wide FROM {{keyed_lines}}
), merged AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id, source_admission_id) > 1 AS conflicts
    FROM (SELECT DISTINCT * EXCLUDE (line_id, received_at, age) FROM lines WHERE NOT is_wide)
), judged AS (
    SELECT *, CASE WHEN conflicts THEN 'conflict'
                   WHEN date_of_admission IS NULL THEN 'undated'
                   WHEN source_admission_id IN (SELECT source_admission_id FROM fact_admissions)
                       THEN 'skipped'
                   WHEN batch_id > min(batch_id) OVER (PARTITION BY source_admission_id, conflicts)
                       THEN 'skipped'
                   ELSE 'inserted' END AS fate
    FROM merged
)
SELECT batch_id, lines_read, wide_lines,
       count(*) FILTER (fate = 'conflict') AS conflict_rows,
       count(*) FILTER (fate <> 'conflict') AS staged,
       count(*) FILTER (fate = 'undated') AS undated,
       count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate = 'skipped') AS skipped,
       coalesce(sum(billing_amount) FILTER (fate = 'inserted'), 0)::DECIMAL(22, 2) AS inserted_billing
FROM (SELECT batch_id, count(*) AS lines_read, count(*) FILTER (is_wide) AS wide_lines
      FROM lines GROUP BY batch_id)
LEFT JOIN judged USING (batch_id)
GROUP BY ALL
