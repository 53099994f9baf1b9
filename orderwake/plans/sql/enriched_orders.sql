SELECT
    o.order_id, full_name, city, product_name, category, brand, courier, shipping_status,
    count(p.payment_id) AS payments,
    coalesce(bool_or(is_paid), false) AS paid,
    $total(CASE WHEN is_paid THEN money END) AS paid_amount,
    net AS total_amount
FROM described_orders o
LEFT JOIN current_shipments s ON s.shipping_id = o.shipping_id
LEFT JOIN current_payments p ON p.order_id = o.order_id
GROUP BY ALL
