WITH flat AS (
    SELECT topic, partition_no, offset_no, source_table, image,
        ['op', 'db', 'schema', 'table_name', '_ingest_date'] AS metadata,
        list_filter(json_keys(image), lambda k: NOT list_contains(metadata, k)) AS own,
        CASE WHEN json_exists(image, '$.op') THEN image ->> '$.op' ELSE op END AS op,
        CASE WHEN json_exists(image, '$.db') THEN image ->> '$.db' ELSE origin ->> '$.db' END AS db,
        CASE WHEN json_exists(image, '$.schema') THEN image ->> '$.schema'
            ELSE origin ->> '$.schema' END AS schema_name,
        CASE WHEN json_exists(image, '$.table_name') THEN image ->> '$.table_name'
            ELSE source_table END AS table_name,
        CASE WHEN json_exists(image, '$._ingest_date') THEN image ->> '$._ingest_date'
            ELSE '2026-03-01' END AS ingest_date
    FROM sound_records
    WHERE db_name = 'data_lake'
)
SELECT * EXCLUDE (image, metadata, own),
    array_to_string(metadata || own, ',') AS field_names,
    CAST(len(list_filter(
        [op, db, schema_name, table_name, ingest_date]
            || list_transform(own, lambda k: image ->> ('$."' || k || '"')),
        lambda v: v IS NULL
    )) AS INTEGER) AS null_fields,
    CAST(len(json_keys(image)) - len(own) AS INTEGER) AS overridden
FROM flat
