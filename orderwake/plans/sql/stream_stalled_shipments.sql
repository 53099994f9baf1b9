WITH moves AS (
    SELECT row_id AS shipping_id, ts_ms, image ->> '$.shipping_status' AS status,
        min(ts_ms) FILTER (status = 'IN_TRANSIT') OVER (PARTITION BY row_id) AS transit_ts_ms
    FROM change_events
    WHERE entity = 'shipping' AND op <> 'd' AND ts_ms IS NOT NULL
)
SELECT shipping_id, transit_ts_ms, transit_ts_ms + 72 * 3600000 AS deadline_ts_ms,
    min(ts_ms) FILTER (status = 'DELIVERED' AND ts_ms >= transit_ts_ms) AS delivered_ts_ms
FROM moves
GROUP BY shipping_id, transit_ts_ms
HAVING deadline_ts_ms < (SELECT max(ts_ms) FROM moves)
    AND (delivered_ts_ms IS NULL OR delivered_ts_ms > deadline_ts_ms)
