SELECT *, false AS is_new FROM dim_insurance
UNION ALL
SELECT (SELECT coalesce(max(insurance_id), 0) FROM dim_insurance WHERE insurance_id > 0)
           + row_number() OVER (ORDER BY match_key),
       min(insurer), true
FROM (SELECT insurance_provider AS insurer, lower(rtrim(insurer, ' ')) AS match_key
      FROM staging_admissions)
ANTI JOIN dim_insurance ON match_key = lower(rtrim(insurance_provider, ' '))
WHERE match_key <> ''
GROUP BY match_key
