SELECT
    l.*,
    split_part(topic, '.', 1) AS db_name,
    entity,
    id_column,
    payload ->> '$.op' AS op,
    $integer(payload -> '$.ts_ms') AS ts_ms,
    $integer(payload -> '$.source.lsn') AS lsn,
    payload -> '$.before' AS old_image,
    payload -> '$.after' AS image,
    payload -> '$.source' AS origin
FROM (
    SELECT *, CASE WHEN json_valid(value) THEN json_extract(value, '$.payload') END AS payload
    FROM change_log
) l
LEFT JOIN entities ON topic IN ('data_lake.public.' || table_name, 'data_staging.public.' || table_name)
