WITH alive AS (
    SELECT DISTINCT topic, date_trunc('minute', record_ts) AS minute FROM live_payloads
), silences AS (
    SELECT topic,
        lag(minute) OVER (PARTITION BY topic ORDER BY minute) + INTERVAL 1 MINUTE AS silent_from,
        minute AS silent_until,
        date_diff('minute', silent_from, silent_until) AS silent_minutes
    FROM alive
), usual AS (
    SELECT topic, (1 + count(*) FILTER (
        ts_ms < epoch_ms(date_trunc('minute', record_ts) - INTERVAL 1 MINUTE)
    )) / (2 + count(*)) AS late_share
    FROM live_payloads
    GROUP BY topic
), counted AS (
    SELECT s.*, count(*) AS held_records, count(*) FILTER (
        record_ts >= silent_until AND record_ts < silent_until + INTERVAL 30 MINUTE
    ) AS released_records
    FROM silences s
    JOIN live_payloads p
        ON p.topic = s.topic AND ts_ms >= epoch_ms(silent_from) AND ts_ms < epoch_ms(silent_until)
    WHERE silent_minutes >= 60
    GROUP BY ALL
)
SELECT counted.*
FROM counted
JOIN usual USING (topic)
WHERE 2 * released_records >= held_records AND pow(late_share, released_records) < 1e-6
