SELECT first_line_id, batch_id, source_admission_id, kept_age, highest_age, distinct_ages, line_count
FROM (
    SELECT * EXCLUDE (line_id, received_at, age, overflowing),
           min(line_id) AS first_line_id, min(age) AS kept_age, max(age) AS highest_age,
           count(DISTINCT age) AS distinct_ages, count(*) AS line_count
    FROM {{keyed_lines}}
    WHERE len(missing) = 0
    GROUP BY ALL
)
WHERE distinct_ages > 1
