SELECT
    o.*,
    s.shipping_status,
    s.courier,
    s._ingestion_time AS shipment_time,
    p.order_id IS NOT NULL AS paid,
    CASE
        WHEN NOT paid THEN 'NEW'
        WHEN shipping_status = 'DELIVERED' THEN 'COMPLETED'
        WHEN shipping_status = 'IN_TRANSIT' THEN 'SHIPPED'
        ELSE 'PAID'
    END AS stage
FROM current_orders o
LEFT JOIN (SELECT DISTINCT order_id FROM current_payments WHERE is_paid) p ON p.order_id = o.order_id
LEFT JOIN current_shipments s ON s.shipping_id = o.shipping_id
