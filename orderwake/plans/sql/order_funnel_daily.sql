SELECT
    order_day,
    count(*) AS orders,
    count(*) FILTER (stage <> 'NEW') AS reached_paid,
    count(*) FILTER (stage IN ('SHIPPED', 'COMPLETED')) AS reached_shipped,
    count(*) FILTER (stage = 'COMPLETED') AS completed,
    completed / count(*) AS completion_rate
FROM staged_orders
GROUP BY order_day
