SELECT folder,
    CASE WHEN record_ts < TIMESTAMP '2026-03-11' THEN '2026-03-01' ELSE '2026-03-11' END AS ingest_date,
    count(*) AS lines, count(DISTINCT row_id) AS ids
FROM routed_records
GROUP BY ALL
