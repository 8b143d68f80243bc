SELECT line_id, batch_id, array_to_string(missing, ',') AS missing_fields,
       len(missing)::INTEGER AS missing_count
FROM {{cleaned_lines}}
WHERE len(missing) > 0
