SELECT batch_id, field_name,
       count(*) FILTER (is_missing) AS missing_cells,
       count(*) FILTER (NOT is_missing AND value IS NULL) AS unparsable_cells,
       count(*) FILTER (value = '') AS blank_cells,
       count(*) FILTER (value <> '') AS valid_cells,
       count(DISTINCT value) FILTER (value <> '') AS distinct_values,
       max(coalesce(length(cell), 0))::INTEGER AS max_length
FROM (SELECT *, coalesce(cell, '') IN {{missing_markers}} AS is_missing FROM {{cleaned_cells}})
GROUP BY batch_id, field_name
