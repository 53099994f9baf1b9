WITH all_rows (folder, row_id, written, date, age) AS (
    SELECT 'customer', customer_id, _ingestion_time, date, age FROM customer_versions
    UNION ALL SELECT 'orders', order_id, _ingestion_time, date, age FROM order_versions
    UNION ALL SELECT 'payments', payment_id, _ingestion_time, date, age FROM payment_versions
    UNION ALL SELECT 'product', product_id, _ingestion_time, date, age FROM product_versions
    UNION ALL SELECT 'shipping', shipping_id, _ingestion_time, date, age FROM shipment_versions
), versions AS (
    SELECT DISTINCT ON (folder, row_id, written) *, CAST($day(date) AS VARCHAR) AS business_date
    FROM all_rows
    WHERE row_id IS NOT NULL AND written >= TIMESTAMP '2026-02-22'
    ORDER BY age
)
SELECT folder, business_date, count(*) AS lines, count(DISTINCT row_id) AS ids
FROM versions v
ANTI JOIN committed_lines l
    ON l.folder = v.folder AND l.row_id = v.row_id AND l.ingestion_us = epoch_us(v.written)
WHERE business_date IS NOT NULL
GROUP BY ALL
