WITH days AS (
    SELECT order_day AS sales_day, count(*) AS orders, $total(gross) AS gmv, $total(net) AS net_sales
    FROM current_orders
    GROUP BY ALL
)
SELECT *,
    (SELECT sum(gmv) FROM days e WHERE e.sales_day <= d.sales_day) AS running_gmv,
    (SELECT sum(gmv) FROM days e WHERE e.sales_day BETWEEN d.sales_day - 6 AND d.sales_day) AS gmv_7d
FROM days d
