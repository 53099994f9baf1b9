SELECT
    e.table_name,
    count(whole_row) AS row_count,
    count(whole_row) - count(row_id) AS null_ids,
    count(whole_row) - count(DISTINCT whole_row) AS repeated_rows,
    count(DISTINCT row_id) FILTER (id_rows > 1) AS repeated_ids,
    count(whole_row) FILTER ($written_day(date) IS NULL) AS bad_dates,
    count(whole_row) FILTER (
        len(list_filter(amounts, lambda a: a IS NOT NULL AND $amount(a) IS NULL)) > 0
        OR (quantity IS NOT NULL AND $quantity(quantity) IS NULL)
    ) AS bad_numbers,
    count(whole_row) FILTER (_row_hash IS DISTINCT FROM expected_hash) AS hash_mismatches
FROM entities e
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY entity, row_id) AS id_rows FROM hashed_rows
) USING (entity)
GROUP BY e.table_name
