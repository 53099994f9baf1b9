SELECT folder, business_date, '2026-03-08' AS ingest_date, count(*) AS lines, count(DISTINCT row_id) AS ids
FROM routed_records
LEFT JOIN (
    SELECT topic, partition_no, max(offset_no) AS skipped
    FROM change_log
    WHERE record_ts < TIMESTAMP '2026-03-08'
    GROUP BY ALL
) USING (topic, partition_no)
WHERE skipped IS NULL OR offset_no > skipped
GROUP BY ALL
