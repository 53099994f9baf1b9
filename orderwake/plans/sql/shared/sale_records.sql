SELECT
    value,
    record_ts,
    ts_ms,
    make_timestamp(ts_ms * 1000) AS sold_at,
    CAST(sold_at + INTERVAL 7 HOUR AS DATE) AS sales_day,
    image ->> '$.order_id' AS order_id,
    image ->> '$.customer_id' AS customer_id,
    image ->> '$.product_id' AS product_id,
    $quantity(image ->> '$.quantity') * CAST($amount(image ->> '$.item_price') AS DECIMAL(28, 2)) AS gross,
    $amount(image ->> '$.total_amount') AS net
FROM live_payloads
WHERE entity = 'orders' AND op = 'c' AND ts_ms IS NOT NULL AND (image ->> '$._op_type') = 'I'
