SELECT product_id, product_name, category, brand, count(*) AS orders,
    CAST(coalesce(sum(units), 0) AS BIGINT) AS units, $total(gross) AS gmv, $total(net) AS net_sales
FROM described_orders
GROUP BY ALL
