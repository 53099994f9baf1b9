SELECT order_day AS sales_day, p.image ->> '$.category' AS category, c.image ->> '$.city' AS city,
    count(*) AS orders, $total(gross) AS gmv, $total(net) AS net_sales
FROM order_states o
LEFT JOIN row_states p ON p.entity = 'product' AND p.row_id = o.product_id
LEFT JOIN row_states c ON c.entity = 'customer' AND c.row_id = o.customer_id
GROUP BY ALL
