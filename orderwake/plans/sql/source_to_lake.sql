SELECT folder, business_date, count(*) AS lines, count(DISTINCT row_id) AS ids
FROM (
    SELECT entity AS folder, CAST($day(date) AS VARCHAR) AS business_date, row_id
    FROM bronze_rows
    WHERE business_date IS NOT NULL
    UNION ALL
    SELECT folder, business_date, row_id FROM routed_records
)
GROUP BY ALL
