WITH valued AS (
    SELECT *, $quantity(quantity) * CAST($amount(item_price) AS DECIMAL(28, 2)) AS gross
    FROM order_versions
), bookings AS (
    SELECT DISTINCT ON (order_id) order_id, _ingestion_time AS booked_at, coalesce(gross, 0) AS booked
    FROM valued
    ORDER BY _ingestion_time NULLS LAST, gross NULLS FIRST
), outcomes AS (
    SELECT order_id, CASE WHEN _is_deleted IS NOT TRUE THEN coalesce(gross, 0) END AS kept
    FROM valued
    WHERE age = 1
)
SELECT CAST(booked_at + INTERVAL 7 HOUR AS DATE) AS booking_day,
    count(*) AS orders,
    count(*) FILTER (kept <> booked) AS edited_orders,
    count(*) FILTER (kept IS NULL) AS cancelled_orders,
    $total(booked) AS booked_gmv,
    $total(kept - booked) AS edited_gmv,
    $total(CASE WHEN kept IS NULL THEN booked END) AS cancelled_gmv,
    $total(kept) AS gmv
FROM bookings
JOIN outcomes USING (order_id)
GROUP BY ALL
