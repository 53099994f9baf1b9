WITH days AS (
    SELECT CAST(start AS DATE) AS backlog_day, start + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS moment
    FROM generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-02-28', INTERVAL 1 DAY) AS t(start)
), standing AS (
    SELECT backlog_day, $amount(total_amount) AS net,
        CASE
            WHEN NOT EXISTS (
                FROM paid_periods p WHERE p.order_id = o.order_id AND p.since <= moment AND moment < p.till
            ) THEN 'NEW'
            WHEN shipping_status = 'DELIVERED' THEN 'COMPLETED'
            WHEN shipping_status = 'IN_TRANSIT' THEN 'SHIPPED'
            ELSE 'PAID'
        END AS stage
    FROM days
    JOIN order_periods o ON o.since <= moment AND moment < o.till
    LEFT JOIN shipment_periods s ON s.shipping_id = o.shipping_id AND s.since <= moment AND moment < s.till
)
SELECT backlog_day, stage, count(*) AS orders, $total(net) AS net_amount
FROM standing
GROUP BY ALL
