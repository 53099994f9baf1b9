SELECT sales_day, category, city, count(*) AS orders, $total(gross) AS gmv, $total(net) AS net_sales
FROM sales
LEFT JOIN current_products USING (product_id)
LEFT JOIN current_customers USING (customer_id)
GROUP BY ALL
