SELECT DISTINCT * EXCLUDE (record_ts) FROM sale_records
