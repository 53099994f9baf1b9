SELECT *, row_number() OVER (
    PARTITION BY payment_id
    ORDER BY _ingestion_time DESC, _op_type DESC, _is_deleted DESC, _source_system DESC,
        _topic_name DESC, _load_date DESC, _row_hash DESC, date DESC, order_id DESC,
        payment_method DESC, payment_status DESC, amount DESC
) AS age
FROM bronze_payments_raw
WHERE payment_id IS NOT NULL
