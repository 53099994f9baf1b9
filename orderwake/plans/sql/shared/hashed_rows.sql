SELECT *, 'bronze_' || entity || '_raw' AS table_name,
    sha256(array_to_string(list_transform(business_values, lambda v: coalesce(v, 'None')), '|'))
        AS expected_hash
FROM bronze_rows
