WITH observed AS (
    SELECT entity, record_ts, image, all_columns,
        unnest(list_distinct(json_keys(image) || all_columns)) AS field_name
    FROM live_payloads
    JOIN entities USING (entity)
    WHERE $is_object(image) AND len(json_keys(image)) > 0
)
SELECT entity, field_name,
    CASE coalesce(json_type(image, '$."' || field_name || '"'), 'MISSING')
        WHEN 'MISSING' THEN 'missing'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        ELSE 'number'
    END AS json_type,
    list_contains(all_columns, field_name) AS declared,
    count(*) AS records, min(record_ts) AS first_seen, max(record_ts) AS last_seen
FROM observed
GROUP BY ALL
