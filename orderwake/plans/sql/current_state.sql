SELECT entity, row_id, op AS last_op, ts_ms AS last_ts_ms, image ->> '$._row_hash' AS row_hash, changes
FROM row_states
JOIN (
    SELECT entity, row_id, count(*) AS changes
    FROM (SELECT DISTINCT entity, row_id, op, ts_ms, lsn FROM change_events)
    GROUP BY ALL
) USING (entity, row_id)
