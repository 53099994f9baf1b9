SELECT entity, row_id, image ->> '$._row_hash' AS row_hash, op AS last_op, ts_ms AS last_ts_ms
FROM row_states
UNION ALL
SELECT entity, row_id, _row_hash, NULL, NULL
FROM (
    SELECT 'customer' AS entity, customer_id AS row_id, _row_hash FROM current_customers
    UNION ALL SELECT 'orders', order_id, _row_hash FROM current_orders
    UNION ALL SELECT 'payments', payment_id, _row_hash FROM current_payments
    UNION ALL SELECT 'product', product_id, _row_hash FROM current_products
    UNION ALL SELECT 'shipping', shipping_id, _row_hash FROM current_shipments
)
ANTI JOIN change_events USING (entity, row_id)
