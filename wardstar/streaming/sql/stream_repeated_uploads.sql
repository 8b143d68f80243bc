SELECT received_at::DATE AS received_date, count(*) AS file_count,
       count(*) FILTER (size = 0) AS empty_files,
       count(*) FILTER (size > 0 AND copy_no > 1) AS repeated_files, sum(size)::BIGINT AS total_chars
FROM (
    SELECT received_at, coalesce(length(csv_text), 0) AS size,
           row_number() OVER (PARTITION BY csv_text ORDER BY received_at, file_id) AS copy_no
    FROM upload_files
)
GROUP BY received_date
