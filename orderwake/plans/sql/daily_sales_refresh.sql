SELECT order_day AS sales_day,
    count(*) FILTER (NOT refreshed) AS orders_before,
    $total(CASE WHEN NOT refreshed THEN gross END) AS gmv_before,
    count(*) FILTER (refreshed) AS orders,
    $total(CASE WHEN refreshed THEN gross END) AS gmv
FROM (
    SELECT false AS refreshed, order_day, gross FROM current_orders
    UNION ALL
    SELECT true, order_day, gross FROM current_orders
    WHERE order_id NOT IN (SELECT row_id FROM change_events WHERE entity = 'orders')
    UNION ALL
    SELECT true, order_day, gross FROM order_states
)
GROUP BY order_day
