WITH bare AS (
    SELECT topic, partition_no, offset_no,
        CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS payload
    FROM live_payloads p
    WHERE p.payload IS NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY topic, value ORDER BY partition_no, offset_no)
)
SELECT topic, partition_no, offset_no, entity AS folder, payload ->> '$.op' AS op,
    payload ->> ('$.after.' || id_column) AS row_id,
    CAST($day(payload ->> '$.after.date') AS VARCHAR) AS business_date
FROM bare
JOIN entities ON table_name = (payload ->> '$.source.table')
WHERE op IN ('c', 'u', 'r')
    AND len(json_keys(payload, '$.after')) > 0
    AND (NOT json_exists(payload, '$.after.date') OR business_date IS NOT NULL)
