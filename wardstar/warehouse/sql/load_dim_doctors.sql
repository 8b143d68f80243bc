SELECT *, false AS is_new FROM dim_doctors
UNION ALL
SELECT (SELECT coalesce(max(doctor_id), 0) FROM dim_doctors WHERE doctor_id > 0)
           + row_number() OVER (ORDER BY match_key),
       min(doctor), true
FROM (SELECT doctor, lower(rtrim(doctor, ' ')) AS match_key FROM staging_admissions)
ANTI JOIN dim_doctors ON match_key = lower(rtrim(doctor_name, ' '))
WHERE match_key <> ''
GROUP BY match_key
