SELECT * FROM log_payloads WHERE db_name = 'data_lake' AND entity IS NOT NULL
