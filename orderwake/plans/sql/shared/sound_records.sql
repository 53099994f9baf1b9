SELECT
    p.*,
    origin ->> '$.table' AS source_table,
    target.entity AS folder,
    image ->> ('$.' || target.id_column) AS row_id,
    image ->> '$.date' AS raw_date,
    CAST($day(raw_date) AS VARCHAR) AS business_date
FROM log_payloads p
LEFT JOIN entities target ON target.table_name = (origin ->> '$.table')
WHERE p.entity IS NOT NULL
    AND op IN ('c', 'u', 'r')
    AND $is_object(image) AND len(json_keys(image)) > 0
    AND $is_object(origin)
    AND (NOT json_exists(image, '$.date') OR business_date IS NOT NULL)
