SELECT *,
    epoch_us(paid_at) - epoch_us(placed_at) AS micros_to_pay,
    epoch_us(delivered_at) - epoch_us(placed_at) AS micros_to_deliver
FROM (
    SELECT order_id, placed_at,
        (SELECT min(p._ingestion_time) FROM bronze_payments_raw p
            WHERE p.order_id = o.order_id AND p._is_deleted IS NOT TRUE
                AND payment_status = 'PAID') AS paid_at,
        (SELECT min(s._ingestion_time) FROM bronze_shipping_raw s
            WHERE s.shipping_id = o.shipping_id AND s._is_deleted IS NOT TRUE
                AND shipping_status IN ('IN_TRANSIT', 'DELIVERED')) AS shipped_at,
        (SELECT min(s._ingestion_time) FROM bronze_shipping_raw s
            WHERE s.shipping_id = o.shipping_id AND s._is_deleted IS NOT TRUE
                AND shipping_status = 'DELIVERED') AS delivered_at
    FROM current_orders o
)
