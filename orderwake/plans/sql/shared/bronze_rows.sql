SELECT 'customer' AS entity, customer_id AS row_id, date, _ingestion_time, _row_hash,
    CAST(to_json(t) AS VARCHAR) AS whole_row, CAST([] AS VARCHAR[]) AS amounts, NULL AS quantity,
    [customer_id, date, full_name, name_id, place_of_birth, date_of_birth, gender, email, phone,
        address, city, postal_code, registration] AS business_values
FROM bronze_customer_raw t
UNION ALL
SELECT 'orders', order_id, date, _ingestion_time, _row_hash,
    CAST(to_json(t) AS VARCHAR), [item_price, subtotal, discount, total_amount], quantity,
    [order_id, date, customer_id, shipping_id, payment_id, product_id, quantity, item_price,
        subtotal, discount, total_amount]
FROM bronze_orders_raw t
UNION ALL
SELECT 'payments', payment_id, date, _ingestion_time, _row_hash,
    CAST(to_json(t) AS VARCHAR), [amount], NULL,
    [payment_id, date, order_id, payment_method, payment_status, amount]
FROM bronze_payments_raw t
UNION ALL
SELECT 'product', product_id, date, _ingestion_time, _row_hash,
    CAST(to_json(t) AS VARCHAR), [base_price], NULL,
    [product_id, date, product_name, category, brand, base_price]
FROM bronze_product_raw t
UNION ALL
SELECT 'shipping', shipping_id, date, _ingestion_time, _row_hash,
    CAST(to_json(t) AS VARCHAR), [shipping_cost], NULL,
    [shipping_id, date, courier, pick_up, delivery, shipping_status, shipping_cost]
FROM bronze_shipping_raw t
