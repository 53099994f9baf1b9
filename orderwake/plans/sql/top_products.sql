SELECT
    CAST(row_number() OVER (ORDER BY $total(gross) DESC, product_id) AS INTEGER) AS rank_no,
    product_id,
    product_name,
    count(*) AS orders,
    $total(gross) AS gmv,
    CAST(gmv AS DOUBLE) / (SELECT nullif(sum(gross), 0) FROM current_orders) AS gmv_share
FROM described_orders
WHERE product_id IS NOT NULL
GROUP BY product_id, product_name
QUALIFY rank_no <= 20
