WITH effects AS {{load_effects}}
SELECT unnest(['before', 'stopped']) AS phase, table_name, rows_before AS row_count,
       max_id_before AS max_id, 0::BIGINT AS changed_rows
FROM effects
UNION ALL
SELECT 'restarted', table_name, rows_after, max_id_after, inserted + updated FROM effects
