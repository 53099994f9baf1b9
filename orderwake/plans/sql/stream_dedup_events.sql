SELECT DISTINCT entity, row_id, op, ts_ms, lsn FROM change_events
