WITH periods AS (
    SELECT entity, row_id, ts_ms AS since,
        lag(ts_ms, 1, 9223372036854775807) OVER (PARTITION BY entity, row_id ORDER BY age) AS till,
        image ->> '$.order_id' AS order_id,
        image ->> '$.shipping_id' AS shipping_id,
        image ->> '$.payment_status' AS payment_status,
        image ->> '$.shipping_status' AS shipping_status
    FROM change_events
    QUALIFY since < till AND NOT gone
), ordered AS (
    FROM periods WHERE entity = 'orders'
), paid AS (
    FROM periods WHERE entity = 'payments' AND payment_status = 'PAID'
), shipped AS (
    FROM periods WHERE entity = 'shipping'
), moments AS (
    SELECT order_id, unnest([since, till]) AS ts_ms FROM ordered
    UNION
    SELECT order_id, unnest([since, till]) FROM paid
    UNION
    SELECT o.order_id, unnest([s.since, s.till]) FROM ordered o JOIN shipped s USING (shipping_id)
), stages AS (
    SELECT m.order_id, ts_ms,
        CASE
            WHEN o.order_id IS NULL THEN NULL
            WHEN NOT EXISTS (
                FROM paid p WHERE p.order_id = m.order_id AND p.since <= ts_ms AND ts_ms < p.till
            ) THEN 'NEW'
            WHEN s.shipping_status = 'DELIVERED' THEN 'COMPLETED'
            WHEN s.shipping_status = 'IN_TRANSIT' THEN 'SHIPPED'
            ELSE 'PAID'
        END AS to_stage
    FROM moments m
    LEFT JOIN ordered o ON o.order_id = m.order_id AND o.since <= ts_ms AND ts_ms < o.till
    LEFT JOIN shipped s ON s.shipping_id = o.shipping_id AND s.since <= ts_ms AND ts_ms < s.till
), moves AS (
    SELECT *, lag(to_stage) OVER (PARTITION BY order_id ORDER BY ts_ms) AS from_stage
    FROM stages
    QUALIFY from_stage IS DISTINCT FROM to_stage
)
SELECT order_id, ts_ms, from_stage, to_stage,
    CASE WHEN from_stage IS NOT NULL
        THEN ts_ms - lag(ts_ms) OVER (PARTITION BY order_id ORDER BY ts_ms) END AS dwell_ms
FROM moves
QUALIFY to_stage IS NOT NULL
