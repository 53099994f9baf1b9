WITH marked AS (
    SELECT topic, partition_no, offset_no,
        value IS NOT NULL AND offset_no > min(offset_no) OVER (PARTITION BY topic, partition_no, value) AS again,
        CASE WHEN NOT again THEN ts_ms END AS timed_ms
    FROM log_payloads
), delayed AS (
    SELECT *, greatest(0, max(timed_ms) OVER (
        PARTITION BY topic, partition_no ORDER BY offset_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - timed_ms) AS delay
    FROM marked
)
SELECT topic, partition_no, count(*) AS records, count(*) FILTER (again) AS redelivered,
    count(timed_ms) AS timed_records, count(*) FILTER (delay > 0) AS out_of_order,
    count(*) FILTER (delay > 3600000) AS over_one_hour, max(delay) AS max_delay_ms
FROM delayed
GROUP BY ALL
