SELECT
    topic,
    date_trunc('hour', p.record_ts) AS hour_start,
    count(*) AS records,
    count(*) - count(s.op) AS dropped,
    count(s.op) - count(folder) AS unrouted,
    count(folder) FILTER (s.op = 'c') AS creates,
    count(folder) FILTER (s.op = 'u') AS updates,
    count(folder) FILTER (s.op = 'r') AS snapshot_reads,
    max(epoch_us(s.record_ts) // 1000 - s.ts_ms) AS max_lag_ms
FROM live_payloads p
LEFT JOIN sound_records s USING (topic, partition_no, offset_no)
GROUP BY ALL
