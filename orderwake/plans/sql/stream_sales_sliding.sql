SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS orders, $total(gross) AS gmv, $total(net) AS net_sales
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, sold_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM sales
)
GROUP BY window_start
