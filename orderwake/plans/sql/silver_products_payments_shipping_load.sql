SELECT entity, row_id, $day(date) AS business_day, label, $amount(raw_amount) AS amount,
    date IS NOT NULL AND business_day IS NULL AS date_failed,
    raw_amount IS NOT NULL AND amount IS NULL AS amount_failed
FROM (
    SELECT 'product' AS entity, product_id AS row_id, date, category AS label, base_price AS raw_amount
    FROM current_products
    UNION ALL SELECT 'payments', payment_id, date, payment_status, amount FROM current_payments
    UNION ALL SELECT 'shipping', shipping_id, date, shipping_status, shipping_cost FROM current_shipments
)
