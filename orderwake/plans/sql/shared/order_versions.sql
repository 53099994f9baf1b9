SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY _ingestion_time DESC, _op_type DESC, _is_deleted DESC, _source_system DESC,
        _topic_name DESC, _load_date DESC, _row_hash DESC, date DESC, customer_id DESC,
        shipping_id DESC, payment_id DESC, product_id DESC, quantity DESC, item_price DESC,
        subtotal DESC, discount DESC, total_amount DESC
) AS age
FROM bronze_orders_raw
WHERE order_id IS NOT NULL
