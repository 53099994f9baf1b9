SELECT * FROM sound_records WHERE db_name = 'data_lake' AND folder IS NOT NULL
