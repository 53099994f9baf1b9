SELECT
    grouping(order_day) = 1 AS all_days,
    grouping(category) = 1 AS all_categories,
    grouping(city) = 1 AS all_cities,
    order_day AS sales_day,
    category,
    city,
    count(*) AS orders,
    count(DISTINCT customer_id) AS buyers,
    $total(gross) AS gmv,
    $total(net) AS net_sales
FROM described_orders
GROUP BY CUBE (order_day, category, city)
HAVING count(*) > 0
