SELECT folder, '2026-03-03' AS ingest_date, business_date, row_id, image ->> '$._row_hash' AS row_hash
FROM routed_records r
WHERE coalesce(business_date, '2026-03-03') = '2026-03-03'
    AND offset_no >= (
        SELECT min(l.offset_no) FROM change_log l
        WHERE l.topic = r.topic AND l.partition_no = r.partition_no AND l.record_ts >= TIMESTAMP '2026-03-03'
    )
