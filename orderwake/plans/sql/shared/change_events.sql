SELECT *, row_number() OVER (
    PARTITION BY entity, row_id ORDER BY ts_ms DESC, lsn DESC, partition_no DESC, offset_no DESC
) AS age
FROM (
    SELECT *,
        (CASE WHEN op = 'd' THEN old_image ELSE image END) -> ('$.' || id_column) AS id_value,
        $string(id_value) AS row_id,
        op = 'd' OR CAST(image -> '$._is_deleted' AS VARCHAR) IS NOT DISTINCT FROM 'true' AS gone
    FROM live_payloads
)
WHERE op IN ('c', 'u', 'r', 'd') AND row_id IS NOT NULL
