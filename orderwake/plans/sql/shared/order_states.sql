SELECT
    row_id AS order_id,
    image ->> '$.customer_id' AS customer_id,
    image ->> '$.product_id' AS product_id,
    image ->> '$.shipping_id' AS shipping_id,
    $day(image ->> '$.date') AS order_day,
    $quantity(image ->> '$.quantity') * CAST($amount(image ->> '$.item_price') AS DECIMAL(28, 2)) AS gross,
    $amount(image ->> '$.total_amount') AS net
FROM row_states
WHERE entity = 'orders'
