WITH confirmed AS (
    SELECT DISTINCT value, ts_ms, image ->> '$.order_id' AS order_id
    FROM live_payloads
    WHERE entity = 'payments' AND op IN ('c', 'u') AND (image ->> '$.payment_status') = 'PAID'
)
SELECT s.order_id, s.ts_ms AS order_ts_ms, count(c.value) AS confirmations,
    min(c.ts_ms) AS first_paid_ts_ms, count(c.value) = 0 AS timed_out
FROM sales s
LEFT JOIN confirmed c ON c.order_id = s.order_id AND c.ts_ms - s.ts_ms BETWEEN -300000 AND 86400000
GROUP BY s.value, s.order_id, s.ts_ms
