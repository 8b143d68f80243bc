WITH lines AS (
    SELECT lower(hospital) AS hospital_key,
           CASE WHEN hospital_latitude IS NOT NULL AND hospital_longitude IS NOT NULL
                THEN [hospital_latitude, hospital_longitude] END AS pair
    FROM {{cleaned_lines}}
    WHERE hospital <> ''
)
SELECT hospital_key, count(*) AS line_count, count(DISTINCT pair) AS distinct_pairs,
       chosen[1] AS hospital_latitude, chosen[2] AS hospital_longitude,
       count(*) FILTER (pair = chosen) AS agreeing_lines
FROM (SELECT *, min(pair) OVER (PARTITION BY hospital_key) AS chosen FROM lines)
GROUP BY hospital_key, chosen
