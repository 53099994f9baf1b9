WITH in_force AS (
    SELECT o.order_id, v.*
    FROM current_orders o
    JOIN product_versions v ON v.product_id = o.product_id AND v._ingestion_time <= o.placed_at
    QUALIFY v.age = min(v.age) OVER (PARTITION BY o.order_id)
)
SELECT o.order_id, o.product_id, placed_at, category, $amount(v.base_price) AS base_price,
    price AS item_price, CAST(CAST(price AS DECIMAL(20, 2)) - $amount(v.base_price) AS DECIMAL(19, 2)) AS price_gap
FROM current_orders o
LEFT JOIN in_force v ON v.order_id = o.order_id AND v._is_deleted IS NOT TRUE
