SELECT topic, partition_no, offset_no,
    $string(image -> '$.date') AS raw_date,
    $day(raw_date) AS business_date,
    business_date <> $written_day(raw_date) AS moved
FROM live_payloads
WHERE $is_object(image) AND json_exists(image, '$.date')
