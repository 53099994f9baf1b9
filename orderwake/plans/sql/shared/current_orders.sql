SELECT
    o.*,
    (SELECT min(v._ingestion_time) FROM bronze_orders_raw v WHERE v.order_id = o.order_id) AS placed_at,
    $day(date) AS order_day,
    $quantity(quantity) AS units,
    $amount(item_price) AS price,
    $amount(subtotal) AS stored_subtotal,
    $amount(discount) AS rebate,
    $amount(total_amount) AS net,
    units * CAST(price AS DECIMAL(28, 2)) AS gross
FROM order_versions o
WHERE age = 1 AND _is_deleted IS NOT TRUE
