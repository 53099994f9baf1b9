WITH by_lake AS (
    SELECT folder, row_id, bool_or(is_deleted) AS gone
    FROM (
        FROM committed_lines
        QUALIFY 1 = rank() OVER (PARTITION BY folder, row_id ORDER BY ingestion_us DESC)
    )
    GROUP BY ALL
), by_log AS (
    SELECT entity AS folder, row_id, gone FROM change_events WHERE age = 1
)
SELECT folder, ingest_date, count(*) AS lines_before,
    count(*) FILTER (coalesce(by_log.gone, by_lake.gone)) AS lines_removed,
    lines_before - lines_removed AS lines_after
FROM committed_lines
LEFT JOIN by_log USING (folder, row_id)
LEFT JOIN by_lake USING (folder, row_id)
GROUP BY folder, ingest_date
