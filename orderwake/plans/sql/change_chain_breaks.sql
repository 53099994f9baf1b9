SELECT topic, partition_no, offset_no, row_id, ts_ms,
    lag(ts_ms) OVER chain AS previous_ts_ms,
    old_image ->> '$._row_hash' AS before_hash,
    lag(image ->> '$._row_hash') OVER chain AS previous_hash
FROM (
    FROM change_events
    QUALIFY age = max(age) OVER (PARTITION BY topic, row_id, op, ts_ms, lsn)
)
WINDOW chain AS (PARTITION BY topic, row_id ORDER BY age DESC)
QUALIFY $is_object(old_image) AND row_number() OVER chain > 1 AND before_hash IS DISTINCT FROM previous_hash
