SELECT order_day AS sales_day, count(*) AS orders, $total(gross) AS gmv, $total(net) AS net_sales
FROM order_states
GROUP BY ALL
