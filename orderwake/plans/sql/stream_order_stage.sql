SELECT
    order_id,
    CASE
        WHEN count(*) FILTER ((p.image ->> '$.payment_status') = 'PAID') = 0 THEN 'NEW'
        WHEN status = 'DELIVERED' THEN 'COMPLETED'
        WHEN status = 'IN_TRANSIT' THEN 'SHIPPED'
        ELSE 'PAID'
    END AS stage,
    count(p.row_id) AS payments,
    status AS shipping_status
FROM order_states o
LEFT JOIN (FROM row_states WHERE entity = 'payments') p ON (p.image ->> '$.order_id') = o.order_id
LEFT JOIN (
    SELECT row_id AS shipping_id, image ->> '$.shipping_status' AS status
    FROM row_states
    WHERE entity = 'shipping'
) USING (shipping_id)
GROUP BY order_id, status
