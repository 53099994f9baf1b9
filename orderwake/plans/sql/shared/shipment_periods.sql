SELECT shipping_id, shipping_status, _ingestion_time AS since,
    lag(_ingestion_time, 1, 'infinity') OVER (PARTITION BY shipping_id ORDER BY age) AS till
FROM shipment_versions
QUALIFY since < till AND _is_deleted IS NOT TRUE
