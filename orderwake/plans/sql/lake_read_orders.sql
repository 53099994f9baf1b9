SELECT
    ingest_date,
    record ->> '$.op' AS op,
    record ->> '$.order_id' AS order_id,
    record ->> '$.customer_id' AS customer_id,
    CASE WHEN length(record ->> '$.date') = 10 THEN $written_day(record ->> '$.date') END AS order_day,
    make_timestamp(ingestion_us) AS ingestion_time,
    DATE '1970-01-01' + CAST($integer(record -> '$._load_date') AS INTEGER) AS load_date,
    is_deleted,
    $quantity(record ->> '$.quantity') AS quantity,
    $amount(record ->> '$.total_amount') AS total_amount
FROM committed_lines
WHERE folder = 'orders' AND record IS NOT NULL
