-- The true line count of every name in the feed, against which the estimates are tested.
SELECT field_name, lower(value) AS match_key,
       (sum(count(*)) OVER (PARTITION BY field_name))::BIGINT AS field_lines, count(*) AS lines
FROM {{cleaned_cells}}
WHERE field_name IN ('patient_name', 'doctor', 'hospital', 'insurance_provider')
  AND value IS NOT NULL
GROUP BY field_name, match_key
