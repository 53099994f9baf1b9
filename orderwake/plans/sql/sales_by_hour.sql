WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(placed_at)), max(placed_at), INTERVAL 1 HOUR))
        AS hour_start
    FROM current_orders
)
SELECT hour_start, count(order_id) AS orders, $total(gross) AS gmv, $total(net) AS net_sales,
    sum(gmv) OVER (ORDER BY hour_start ROWS 23 PRECEDING) AS gmv_24h
FROM hours
LEFT JOIN current_orders ON date_trunc('hour', placed_at) = hour_start
GROUP BY hour_start
