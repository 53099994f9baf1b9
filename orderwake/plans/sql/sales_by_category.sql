SELECT category, count(*) AS orders, count(DISTINCT product_id) AS products,
    $total(gross) AS gmv, $total(net) AS net_sales,
    CAST(gmv AS DOUBLE) / (SELECT nullif(sum(gross), 0) FROM current_orders) AS gmv_share
FROM described_orders
GROUP BY category
