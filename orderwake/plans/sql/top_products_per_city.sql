SELECT
    city,
    CAST(row_number() OVER (PARTITION BY city ORDER BY $total(gross) DESC, product_id) AS INTEGER) AS rank_no,
    product_id,
    product_name,
    count(*) AS orders,
    $total(gross) AS gmv
FROM described_orders
WHERE city IS NOT NULL AND product_id IS NOT NULL
GROUP BY city, product_id, product_name
QUALIFY rank_no <= 3
