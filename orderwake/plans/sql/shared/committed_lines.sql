SELECT l.*,
    record -> ('$.' || id_column) AS id_value,
    $string(id_value) AS row_id,
    $integer(record -> '$._ingestion_time') AS ingestion_us,
    CASE WHEN json_type(record, '$._is_deleted') = 'BOOLEAN'
        THEN (record ->> '$._is_deleted') = 'true' END AS is_deleted
FROM (
    SELECT *,
        split_part(file_path, '/', 1) AS folder,
        split_part(file_path, '/', 2) AS ingest_date,
        CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN CAST(line AS JSON) END AS record
    FROM lake_lines
    WHERE file_path LIKE '%.json' AND split_part(file_path, '/', -1) NOT LIKE '.%'
) l
LEFT JOIN entities ON entity = folder
