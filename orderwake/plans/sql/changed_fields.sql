SELECT DISTINCT entity, image ->> ('$.' || id_column) AS row_id, ts_ms, lsn, column_name,
    old_image ->> ('$.' || column_name) AS old_value,
    image ->> ('$.' || column_name) AS new_value
FROM (
    SELECT p.*, unnest(business_columns) AS column_name
    FROM live_payloads p
    JOIN entities USING (entity)
    WHERE op = 'u' AND $is_object(old_image) AND $is_object(image)
)
WHERE old_value IS DISTINCT FROM new_value
