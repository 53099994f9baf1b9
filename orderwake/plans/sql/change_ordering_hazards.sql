WITH last_arrivals AS (
    SELECT DISTINCT ON (entity, row_id) *,
        count(DISTINCT partition_no) OVER (PARTITION BY entity, row_id) AS partitions
    FROM change_events
    ORDER BY record_ts DESC, partition_no DESC, offset_no DESC
)
SELECT entity,
    count(*) AS changed_rows,
    count(*) FILTER (partitions > 1) AS split_rows,
    count(*) FILTER (
        (a.op, a.ts_ms, a.lsn, a.gone) IS DISTINCT FROM (n.op, n.ts_ms, n.lsn, n.gone)
    ) AS stale_rows,
    count(*) FILTER (n.gone AND NOT a.gone) AS revived_rows
FROM last_arrivals a
JOIN change_events n USING (entity, row_id)
WHERE n.age = 1
GROUP BY ALL
