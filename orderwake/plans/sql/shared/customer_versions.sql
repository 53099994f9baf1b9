SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY _ingestion_time DESC, _op_type DESC, _is_deleted DESC, _source_system DESC,
        _topic_name DESC, _load_date DESC, _row_hash DESC, date DESC, full_name DESC, name_id DESC,
        place_of_birth DESC, date_of_birth DESC, gender DESC, email DESC, phone DESC, address DESC,
        city DESC, postal_code DESC, registration DESC
) AS age
FROM bronze_customer_raw
WHERE customer_id IS NOT NULL
