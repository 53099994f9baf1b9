WITH observed AS (
    SELECT *, _is_deleted IS TRUE AS deleted,
        [full_name, email, phone, address, city, postal_code, CAST(deleted AS VARCHAR)] AS tracked
    FROM customer_versions
    WHERE _ingestion_time IS NOT NULL
    QUALIFY age = min(age) OVER (PARTITION BY customer_id, _ingestion_time)
), openings AS (
    FROM observed
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY _ingestion_time)
)
SELECT customer_id, CAST(row_number() OVER life AS INTEGER) AS version_no, _ingestion_time AS valid_from,
    lead(_ingestion_time) OVER life AS valid_to, email, city, deleted
FROM openings
WINDOW life AS (PARTITION BY customer_id ORDER BY _ingestion_time)
