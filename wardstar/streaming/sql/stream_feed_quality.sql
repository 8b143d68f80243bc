SELECT batch_id, coalesce(nullif(lower(hospital), ''), 'unknown') AS hospital_key,
       count(*) AS lines_read,
       count(*) FILTER (NOT is_wide AND len(missing) = 0) AS accepted,
       count(*) FILTER (NOT is_wide AND len(missing) > 0) AS incomplete,
       count(*) FILTER (is_wide) AS too_wide
FROM (SELECT *, line_id IN (SELECT line_id FROM {{check_widths}}) AS is_wide FROM {{cleaned_lines}})
GROUP BY ALL
