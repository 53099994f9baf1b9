WITH series AS (
    SELECT unnest(generate_series(date_trunc('hour', min(sold_at)), max(sold_at), INTERVAL 1 HOUR)) AS hour_start
    FROM sales
), hours AS (
    SELECT hour_start, $total(gross) AS gmv
    FROM series
    LEFT JOIN sales ON date_trunc('hour', sold_at) = hour_start
    GROUP BY ALL
)
SELECT h.hour_start, h.gmv, CAST(avg(e.gmv) AS DOUBLE) AS baseline,
    CASE
        WHEN baseline > 0 AND h.gmv > 2 * baseline THEN 'spike'
        WHEN baseline > 0 AND h.gmv < baseline / 2 THEN 'drop'
        ELSE 'none'
    END AS alert
FROM hours h
LEFT JOIN hours e ON hour(e.hour_start) = hour(h.hour_start)
    AND e.hour_start BETWEEN h.hour_start - INTERVAL 7 DAY AND h.hour_start - INTERVAL 1 DAY
GROUP BY h.hour_start, h.gmv
