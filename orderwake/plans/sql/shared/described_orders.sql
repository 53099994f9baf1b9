SELECT o.*, p.product_name, p.category, p.brand, c.full_name, c.city
FROM current_orders o
LEFT JOIN current_products p ON p.product_id = o.product_id
LEFT JOIN current_customers c ON c.customer_id = o.customer_id
