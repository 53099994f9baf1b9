SELECT folder, 'normal' AS origin, count(*) AS lines, count(DISTINCT row_id) AS ids
FROM routed_records
WHERE record_ts >= TIMESTAMP '2026-03-10 12:00:00'
GROUP BY folder
UNION ALL
SELECT folder, 'backfill', count(*), count(DISTINCT row_id)
FROM routed_records r
WHERE coalesce(business_date, '2026-03-10') = '2026-03-10'
    AND offset_no >= (
        SELECT min(l.offset_no) FROM change_log l
        WHERE l.topic = r.topic AND l.partition_no = r.partition_no
            AND l.record_ts >= TIMESTAMP '2026-03-10 06:00:00'
    )
GROUP BY folder
