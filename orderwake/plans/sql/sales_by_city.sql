SELECT city, count(*) AS orders, count(DISTINCT customer_id) AS buyers,
    $total(gross) AS gmv, $total(net) AS net_sales, CAST(avg(net) AS DOUBLE) AS avg_order_value
FROM described_orders
GROUP BY city
