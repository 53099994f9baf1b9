SELECT *, row_number() OVER (
    PARTITION BY product_id
    ORDER BY _ingestion_time DESC, _op_type DESC, _is_deleted DESC, _source_system DESC,
        _topic_name DESC, _load_date DESC, _row_hash DESC, date DESC, product_name DESC,
        category DESC, brand DESC, base_price DESC
) AS age
FROM bronze_product_raw
WHERE product_id IS NOT NULL
