WITH in_source AS (
    SELECT DISTINCT entity AS folder, row_id, _ingestion_time AS written, true AS expected FROM bronze_rows
), in_lake AS (
    SELECT folder, row_id, make_timestamp(ingestion_us) AS written, count(*) AS copies
    FROM committed_lines
    GROUP BY ALL
)
SELECT folder, date_trunc('hour', written) AS hour_start,
    count(expected) AS source_versions,
    count(*) FILTER (copies IS NULL) AS missing,
    count(*) FILTER (expected AND copies > 1) AS doubled,
    count(*) FILTER (expected IS NULL) AS unexpected
FROM in_source
FULL JOIN in_lake USING (folder, row_id, written)
WHERE row_id IS NOT NULL AND written >= TIMESTAMP '2026-02-22'
GROUP BY ALL
