-- One row per line and field, with the raw cell and its cleaned value as text.
SELECT line_id, batch_id, field_name, cell, value
FROM raw_admissions
     UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (line_id, batch_id, received_at))))
LEFT JOIN (
    UNPIVOT (
        SELECT line_id, COLUMNS(* EXCLUDE (line_id, batch_id, received_at, overflowing, missing))::VARCHAR
        FROM {{cleaned_lines}}
    ) ON COLUMNS(* EXCLUDE (line_id)) INTO NAME field_name VALUE value
) USING (line_id, field_name)
