SELECT *, false AS is_new FROM dim_hospitals
UNION ALL
SELECT (SELECT coalesce(max(hospital_id), 0) FROM dim_hospitals WHERE hospital_id > 0)
           + row_number() OVER (ORDER BY match_key),
       min(hospital), min(pair)[1], min(pair)[2], true
FROM (
    SELECT hospital, lower(rtrim(hospital, ' ')) AS match_key,
           CASE WHEN hospital_latitude IS NOT NULL AND hospital_longitude IS NOT NULL
                THEN [hospital_latitude, hospital_longitude] END AS pair
    FROM staging_admissions
)
ANTI JOIN dim_hospitals ON match_key = lower(rtrim(hospital_name, ' '))
WHERE match_key <> ''
GROUP BY match_key
