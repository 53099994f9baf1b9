SELECT order_id, stage, paid, shipping_status,
    NOT paid
        AND coalesce(shipping_status IN ('IN_TRANSIT', 'DELIVERED'), false)
        AND NOT EXISTS (FROM current_payments p WHERE p.order_id = o.order_id AND payment_method = 'COD')
        AS unpaid_shipment
FROM staged_orders o
