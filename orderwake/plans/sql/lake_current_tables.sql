SELECT folder, row_id, record ->> '$.date' AS business_date, record ->> '$._row_hash' AS row_hash,
    ingestion_us, count(*) OVER (PARTITION BY folder, row_id) AS lines
FROM committed_lines
WHERE row_id IS NOT NULL
QUALIFY is_deleted IS NOT TRUE AND 1 = row_number() OVER (
    PARTITION BY folder, row_id ORDER BY ingestion_us DESC, file_path DESC, line_no DESC
)
