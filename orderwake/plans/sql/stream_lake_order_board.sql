WITH newest AS (
    SELECT folder, row_id, record
    FROM committed_lines
    WHERE row_id IS NOT NULL
    QUALIFY is_deleted IS NOT TRUE AND 1 = row_number() OVER (
        PARTITION BY folder, row_id ORDER BY ingestion_us DESC, file_path DESC, line_no DESC
    )
), placed AS (
    SELECT row_id AS order_id, record ->> '$.date' AS written, record ->> '$.quantity' AS units,
        record ->> '$.item_price' AS price, record ->> '$.shipping_id' AS shipping_id
    FROM newest
    WHERE folder = 'orders'
), paid AS (
    SELECT DISTINCT record ->> '$.order_id' AS order_id, true AS is_paid
    FROM newest
    WHERE folder = 'payments' AND (record ->> '$.payment_status') = 'PAID'
), shipped AS (
    SELECT row_id AS shipping_id, record ->> '$.shipping_status' AS status
    FROM newest
    WHERE folder = 'shipping'
)
SELECT CASE WHEN length(written) = 10 THEN $written_day(written) END AS sales_day,
    CASE
        WHEN is_paid IS NULL THEN 'NEW'
        WHEN status = 'DELIVERED' THEN 'COMPLETED'
        WHEN status = 'IN_TRANSIT' THEN 'SHIPPED'
        ELSE 'PAID'
    END AS stage,
    count(*) AS orders,
    $total(gross) AS gmv
FROM (SELECT *, $quantity(units) * CAST($amount(price) AS DECIMAL(28, 2)) AS gross FROM placed)
LEFT JOIN paid USING (order_id)
LEFT JOIN shipped USING (shipping_id)
GROUP BY ALL
