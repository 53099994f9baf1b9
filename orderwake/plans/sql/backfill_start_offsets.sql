SELECT topic, partition_no, start_offset, max(offset_no) AS last_offset,
    count(*) FILTER (offset_no >= start_offset) AS records_to_read,
    count(*) FILTER (offset_no >= start_offset AND record_ts < TIMESTAMP '2026-03-10 06:00:00') AS older_records
FROM (
    SELECT *, min(offset_no) FILTER (record_ts >= TIMESTAMP '2026-03-10 06:00:00')
        OVER (PARTITION BY topic, partition_no) AS start_offset
    FROM live_payloads
)
GROUP BY topic, partition_no, start_offset
