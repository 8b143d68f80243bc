WITH versions AS (
    SELECT * EXCLUDE (line_id, received_at, overflowing), count(*) AS lines
    FROM {{cleaned_lines}}
    GROUP BY ALL
), clean AS (
    SELECT batch_id, count(*) AS clean_rows FROM {{clean_admissions}} GROUP BY batch_id
)
SELECT batch_id,
       sum(lines)::BIGINT AS lines_read,
       sum(lines - 1)::BIGINT AS duplicates,
       count(*) FILTER (len(missing) > 0) AS incomplete,
       count(*) FILTER (len(missing) = 0) - coalesce(any_value(clean_rows), 0) AS age_merged,
       coalesce(any_value(clean_rows), 0) AS clean_rows
FROM versions LEFT JOIN clean USING (batch_id)
GROUP BY batch_id
