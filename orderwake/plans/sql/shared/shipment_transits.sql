SELECT s.*, departed_at,
    CASE WHEN delivered_at >= departed_at
        THEN (epoch_us(delivered_at) - epoch_us(departed_at)) / 3600e6 END AS transit_hours
FROM current_shipments s
JOIN (
    SELECT shipping_id,
        min(_ingestion_time) FILTER (shipping_status = 'IN_TRANSIT') AS departed_at,
        min(_ingestion_time) FILTER (shipping_status = 'DELIVERED') AS delivered_at
    FROM bronze_shipping_raw
    GROUP BY ALL
) USING (shipping_id)
