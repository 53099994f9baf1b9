SELECT topic, partition_no, offset_no,
    CASE
        WHEN value IS NULL OR NOT json_valid(value) OR NOT regexp_matches(value, '^\s*\{') THEN 'bad_json'
        WHEN coalesce(CAST(payload AS VARCHAR), 'null') IN ('null', 'false', '0', '0.0', '""', '[]', '{}')
            THEN 'no_payload'
        WHEN NOT $is_object(payload) THEN 'bad_payload'
        WHEN coalesce(CAST(image AS VARCHAR), 'null') IN ('null', 'false', '0', '0.0', '""', '[]', '{}')
            THEN 'no_after'
        WHEN op IS NULL OR op NOT IN ('c', 'u', 'r') THEN 'op_filtered'
        WHEN NOT $is_object(image) THEN 'bad_after'
        WHEN json_exists(image, '$.date') AND $day(image ->> '$.date') IS NULL THEN 'bad_date'
        WHEN NOT $is_object(origin) THEN 'no_source'
        WHEN (origin ->> '$.table') IN (SELECT table_name FROM entities) THEN 'kept'
        ELSE 'unrouted'
    END AS outcome
FROM live_payloads
