SELECT order_id, order_day, customer_id, shipping_id, product_id, units AS quantity,
    price AS item_price, stored_subtotal AS subtotal, rebate AS discount, net AS total_amount,
    concat_ws(',',
        CASE WHEN o.date IS NOT NULL AND order_day IS NULL THEN 'date' END,
        CASE WHEN o.quantity IS NOT NULL AND units IS NULL THEN 'quantity' END,
        CASE WHEN o.item_price IS NOT NULL AND price IS NULL THEN 'item_price' END,
        CASE WHEN o.subtotal IS NOT NULL AND stored_subtotal IS NULL THEN 'subtotal' END,
        CASE WHEN o.discount IS NOT NULL AND rebate IS NULL THEN 'discount' END,
        CASE WHEN o.total_amount IS NOT NULL AND net IS NULL THEN 'total_amount' END
    ) AS failed_columns
FROM current_orders o
