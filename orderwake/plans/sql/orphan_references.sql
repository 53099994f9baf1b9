WITH pointers AS (
    SELECT 'customer' AS entity, customer_id AS row_id FROM current_orders
    UNION ALL SELECT 'product', product_id FROM current_orders
    UNION ALL SELECT 'shipping', shipping_id FROM current_orders
    UNION ALL SELECT 'payments', payment_id FROM current_orders
    UNION ALL SELECT 'orders', order_id FROM current_payments
), live AS (
    SELECT 'customer' AS entity, customer_id AS row_id FROM current_customers
    UNION ALL SELECT 'product', product_id FROM current_products
    UNION ALL SELECT 'shipping', shipping_id FROM current_shipments
    UNION ALL SELECT 'payments', payment_id FROM current_payments
    UNION ALL SELECT 'orders', order_id FROM current_orders
), judged AS (
    SELECT *,
        CASE
            WHEN row_id IS NULL THEN 'null'
            WHEN EXISTS (FROM live t WHERE t.entity = p.entity AND t.row_id = p.row_id) THEN 'live'
            WHEN EXISTS (FROM bronze_rows t WHERE t.entity = p.entity AND t.row_id = p.row_id) THEN 'deleted'
            ELSE 'orphan'
        END AS target
    FROM pointers p
)
SELECT
    CASE WHEN entity = 'orders' THEN 'payments.' ELSE 'orders.' END || id_column AS link,
    count(target) AS children,
    count(*) FILTER (target = 'null') AS null_refs,
    count(*) FILTER (target = 'live') AS matched,
    count(*) FILTER (target = 'deleted') AS deleted_parents,
    count(*) FILTER (target = 'orphan') AS orphans,
    count(DISTINCT row_id) FILTER (target = 'orphan') AS orphan_ids
FROM entities
LEFT JOIN judged USING (entity)
GROUP BY 1
