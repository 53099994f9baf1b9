SELECT order_id, _ingestion_time AS since,
    lag(_ingestion_time, 1, 'infinity') OVER (PARTITION BY payment_id ORDER BY age) AS till
FROM payment_versions
QUALIFY since < till AND _is_deleted IS NOT TRUE AND payment_status = 'PAID'
