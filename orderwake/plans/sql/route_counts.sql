SELECT topic, source_table, op, folder, count(*) AS records
FROM sound_records
WHERE db_name = 'data_lake'
GROUP BY ALL
