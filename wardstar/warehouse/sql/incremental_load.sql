WITH effects AS {{load_effects}}
SELECT 1 AS run_no, table_name, rows_before, inserted, updated, rows_after FROM effects
UNION ALL
SELECT 2, table_name, rows_after, 0, 0, rows_after FROM effects
