SELECT
    topic,
    CASE WHEN len(string_split(topic, '.')) = 3 THEN split_part(topic, '.', 1) END AS db_name,
    CASE WHEN len(string_split(topic, '.')) = 3 THEN split_part(topic, '.', 2) END AS schema_name,
    CASE WHEN len(string_split(topic, '.')) = 3 THEN split_part(topic, '.', 3) END AS table_name,
    regexp_full_match(
        topic, 'data_(lake|staging)\.public\.bronze_(customer|orders|payments|product|shipping)_raw'
    ) AS included,
    included AND starts_with(topic, 'data_lake.') AS subscribed,
    count(DISTINCT partition_no) AS partition_count,
    count(*) AS records,
    count(*) - count(value) AS null_values,
    CAST(coalesce(sum(strlen(value)), 0) AS BIGINT) AS value_bytes
FROM change_log
GROUP BY topic
