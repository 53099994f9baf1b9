WITH last_events AS (
    FROM change_events
    WHERE entity = 'payments' AND ts_ms < epoch_ms(TIMESTAMP '2026-03-10 04:00:00')
    QUALIFY age = min(age) OVER (PARTITION BY row_id)
)
SELECT payment_id, order_id, payment_method, payment_status, money AS amount
FROM current_payments
WHERE payment_id NOT IN (SELECT row_id FROM last_events)
UNION ALL
SELECT row_id, image ->> '$.order_id', image ->> '$.payment_method', image ->> '$.payment_status',
    $amount(image ->> '$.amount')
FROM last_events
WHERE NOT gone
