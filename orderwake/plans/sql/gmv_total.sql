SELECT
    count(*) AS orders,
    CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
    $total(gross) AS gmv,
    $total(rebate) AS discount_total,
    $total(net) AS net_sales,
    count(*) - count(gross) AS unpriced_orders
FROM current_orders
