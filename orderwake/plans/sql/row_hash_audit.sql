SELECT table_name, row_id, _ingestion_time AS ingestion_time, _row_hash AS stored_hash, expected_hash,
    CASE
        WHEN _row_hash IS NULL THEN 'missing'
        WHEN lower(_row_hash) = expected_hash THEN 'letter_case'
        ELSE 'mismatch'
    END AS problem
FROM hashed_rows
WHERE _row_hash IS DISTINCT FROM expected_hash
