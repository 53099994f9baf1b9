WITH staged AS (
    FROM staging_orders_raw
    WHERE order_id IS NOT NULL
    QUALIFY _is_deleted IS NOT TRUE AND 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY _ingestion_time DESC, _op_type DESC, _is_deleted DESC, _source_system DESC,
            _topic_name DESC, _load_date DESC, _row_hash DESC, date DESC, customer_id DESC,
            shipping_id DESC, payment_id DESC, product_id DESC, quantity DESC, item_price DESC,
            subtotal DESC, discount DESC, total_amount DESC
    )
)
SELECT
    coalesce(a.order_id, b.order_id) AS order_id,
    CASE WHEN a.order_id IS NULL THEN 'c' WHEN b.order_id IS NULL THEN 'd' ELSE 'u' END AS op,
    CASE WHEN op = 'u' THEN concat_ws(',',
        CASE WHEN a.date IS DISTINCT FROM b.date THEN 'date' END,
        CASE WHEN a.customer_id IS DISTINCT FROM b.customer_id THEN 'customer_id' END,
        CASE WHEN a.shipping_id IS DISTINCT FROM b.shipping_id THEN 'shipping_id' END,
        CASE WHEN a.payment_id IS DISTINCT FROM b.payment_id THEN 'payment_id' END,
        CASE WHEN a.product_id IS DISTINCT FROM b.product_id THEN 'product_id' END,
        CASE WHEN a.quantity IS DISTINCT FROM b.quantity THEN 'quantity' END,
        CASE WHEN a.item_price IS DISTINCT FROM b.item_price THEN 'item_price' END,
        CASE WHEN a.subtotal IS DISTINCT FROM b.subtotal THEN 'subtotal' END,
        CASE WHEN a.discount IS DISTINCT FROM b.discount THEN 'discount' END,
        CASE WHEN a.total_amount IS DISTINCT FROM b.total_amount THEN 'total_amount' END
    ) END AS changed_columns,
    a.total_amount AS before_total,
    b.total_amount AS after_total
FROM staged a
FULL JOIN current_orders b ON a.order_id = b.order_id
WHERE changed_columns IS DISTINCT FROM ''
