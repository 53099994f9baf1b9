SELECT order_id, date AS raw_date, customer_id, product_id, quantity, item_price, total_amount,
    CAST(NULL AS VARCHAR) AS last_op
FROM current_orders
WHERE order_id NOT IN (SELECT row_id FROM change_events WHERE entity = 'orders')
UNION ALL
SELECT row_id, image ->> '$.date', image ->> '$.customer_id', image ->> '$.product_id',
    image ->> '$.quantity', image ->> '$.item_price', image ->> '$.total_amount', op
FROM row_states
WHERE entity = 'orders'
