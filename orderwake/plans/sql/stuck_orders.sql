SELECT order_id, stage, last_activity,
    (epoch_us(TIMESTAMP '2026-03-01') - epoch_us(last_activity)) // 3600000000 AS idle_hours, courier
FROM (
    SELECT *, greatest(
        _ingestion_time,
        shipment_time,
        (SELECT max(p._ingestion_time) FROM current_payments p WHERE p.order_id = o.order_id)
    ) AS last_activity
    FROM staged_orders o
)
WHERE stage <> 'COMPLETED' AND last_activity < TIMESTAMP '2026-03-01' - INTERVAL 72 HOUR
