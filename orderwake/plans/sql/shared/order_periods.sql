SELECT *, _ingestion_time AS since,
    lag(_ingestion_time, 1, 'infinity') OVER (PARTITION BY order_id ORDER BY age) AS till
FROM order_versions
QUALIFY since < till AND _is_deleted IS NOT TRUE
