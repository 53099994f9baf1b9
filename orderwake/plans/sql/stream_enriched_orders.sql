WITH in_force AS (
    SELECT s.value, e.entity, CASE WHEN NOT gone THEN image END AS image
    FROM sales s
    JOIN change_events e ON e.ts_ms <= s.ts_ms
        AND e.row_id = CASE e.entity WHEN 'product' THEN s.product_id WHEN 'customer' THEN s.customer_id END
    QUALIFY age = min(age) OVER (PARTITION BY s.value, e.entity)
)
SELECT order_id, ts_ms, p.image ->> '$.category' AS category,
    $amount(p.image ->> '$.base_price') AS base_price, c.image ->> '$.city' AS city
FROM sales s
LEFT JOIN in_force p ON p.value = s.value AND p.entity = 'product'
LEFT JOIN in_force c ON c.value = s.value AND c.entity = 'customer'
