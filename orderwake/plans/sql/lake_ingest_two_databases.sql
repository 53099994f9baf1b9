SELECT db_name, folder, business_date, count(*) AS lines, count(DISTINCT row_id) AS ids
FROM sound_records
WHERE folder IS NOT NULL
GROUP BY ALL
