WITH moments AS (
    SELECT order_id, _ingestion_time AS moment FROM order_versions
    UNION
    SELECT order_id, unnest([since, till]) FROM paid_periods
    UNION
    SELECT order_id, s._ingestion_time FROM order_versions JOIN shipment_versions s USING (shipping_id)
), stages AS (
    SELECT m.order_id, moment,
        CASE
            WHEN o.order_id IS NULL THEN NULL
            WHEN NOT EXISTS (
                FROM paid_periods p WHERE p.order_id = m.order_id AND p.since <= moment AND moment < p.till
            ) THEN 'NEW'
            WHEN shipping_status = 'DELIVERED' THEN 'COMPLETED'
            WHEN shipping_status = 'IN_TRANSIT' THEN 'SHIPPED'
            ELSE 'PAID'
        END AS to_stage
    FROM moments m
    LEFT JOIN order_periods o ON o.order_id = m.order_id AND o.since <= moment AND moment < o.till
    LEFT JOIN shipment_periods s ON s.shipping_id = o.shipping_id AND s.since <= moment AND moment < s.till
    WHERE isfinite(moment)
), moves AS (
    SELECT *, lag(to_stage) OVER (PARTITION BY order_id ORDER BY moment) AS from_stage
    FROM stages
    QUALIFY from_stage IS DISTINCT FROM to_stage
), timed AS (
    SELECT *, epoch_us(moment) - epoch_us(lag(moment) OVER (PARTITION BY order_id ORDER BY moment)) AS dwell
    FROM moves
)
SELECT from_stage, to_stage, count(*) AS transitions, avg(dwell) / 1e6 AS avg_seconds,
    list_position(['NEW', 'PAID', 'SHIPPED', 'COMPLETED'], to_stage)
        < list_position(['NEW', 'PAID', 'SHIPPED', 'COMPLETED'], from_stage) AS backward
FROM timed
WHERE from_stage IS NOT NULL AND to_stage IS NOT NULL
GROUP BY from_stage, to_stage
