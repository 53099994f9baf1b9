SELECT topic, partition_no,
    lag(offset_no) OVER along + 1 AS first_missing,
    offset_no - 1 AS last_missing,
    offset_no - lag(offset_no) OVER along - 1 AS missing_offsets,
    lag(record_ts) OVER along AS before_ts,
    record_ts AS after_ts
FROM change_log
WINDOW along AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY missing_offsets > 0
