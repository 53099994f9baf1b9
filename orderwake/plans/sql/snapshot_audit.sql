WITH reads AS (
    SELECT DISTINCT ON (entity, row_id) entity, row_id, image ->> '$._row_hash' AS row_hash
    FROM change_events
    WHERE op = 'r'
    ORDER BY age
), in_tables (entity, row_id, row_hash) AS (
    SELECT 'customer', customer_id, _row_hash FROM current_customers
    UNION ALL SELECT 'orders', order_id, _row_hash FROM current_orders
    UNION ALL SELECT 'payments', payment_id, _row_hash FROM current_payments
    UNION ALL SELECT 'product', product_id, _row_hash FROM current_products
    UNION ALL SELECT 'shipping', shipping_id, _row_hash FROM current_shipments
)
SELECT entity,
    count(*) FILTER (r.row_id = t.row_id AND r.row_hash IS NOT DISTINCT FROM t.row_hash) AS matching,
    count(*) FILTER (r.row_id = t.row_id AND r.row_hash IS DISTINCT FROM t.row_hash) AS differing,
    count(*) FILTER (t.row_id IS NULL) AS unknown,
    count(*) FILTER (r.row_id IS NULL) AS unread
FROM reads r
FULL JOIN in_tables t USING (entity, row_id)
GROUP BY ALL
