SELECT *, row_number() OVER (
    PARTITION BY shipping_id
    ORDER BY _ingestion_time DESC, _op_type DESC, _is_deleted DESC, _source_system DESC,
        _topic_name DESC, _load_date DESC, _row_hash DESC, date DESC, courier DESC, pick_up DESC,
        delivery DESC, shipping_status DESC, shipping_cost DESC
) AS age
FROM bronze_shipping_raw
WHERE shipping_id IS NOT NULL
