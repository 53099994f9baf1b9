SELECT
    sales_day,
    CAST(row_number() OVER (PARTITION BY sales_day ORDER BY $total(gross) DESC, product_id) AS INTEGER) AS rank_no,
    product_id,
    count(*) AS orders,
    $total(gross) AS gmv
FROM sales
WHERE product_id IS NOT NULL
GROUP BY sales_day, product_id
QUALIFY rank_no <= 5
