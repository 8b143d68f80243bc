-- The records of every readable file as lists of cells. Record 0 is the header, whose cells are
-- repeated in `header` with spaces for underscores.
WITH tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
    FROM (
        SELECT file_id,
               regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', '') || chr(13) || chr(10),
                                  '("([^"]|"")*"([^",\n][^,\n]*)?|[^,\n]*)[,\n]') AS found
        FROM upload_files
    )
), cells AS (
    SELECT file_id, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS cell,
           regexp_extract(cell, '(?s)^"((?:[^"]|"")*)(")([^"].*)?$', ['inside', 'closer', 'after'])
               AS quoted,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY token_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM tokens
), records AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
           list(CASE WHEN quoted.closer = '"' THEN replace(quoted.inside, '""', '"') || quoted.after
                     ELSE cell END ORDER BY token_no) AS cells,
           bool_or(starts_with(cell, '"') AND quoted.closer <> '"') AS unclosed
    FROM cells
    GROUP BY file_id, line_no
    HAVING count(*) > 1 OR min(cell) <> ''
)
SELECT file_id, r.record_no, r.cells,
       list_transform(h.cells, lambda cell: replace(cell, '_', ' ')) AS header
FROM records r JOIN (FROM records WHERE record_no = 0) h USING (file_id)
QUALIFY NOT bool_or(r.unclosed OR len(r.cells) > len(h.cells)) OVER (PARTITION BY file_id)
