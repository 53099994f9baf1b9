SELECT customer_id, business_day, full_name, born AS date_of_birth, email, address, city, postal_code,
    registered AS registration,
    concat_ws(',',
        CASE WHEN c.date IS NOT NULL AND business_day IS NULL THEN 'date' END,
        CASE WHEN c.date_of_birth IS NOT NULL AND born IS NULL THEN 'date_of_birth' END,
        CASE WHEN c.registration IS NOT NULL AND registered IS NULL THEN 'registration' END
    ) AS failed_columns
FROM (
    SELECT *,
        $day(date) AS business_day,
        CASE WHEN length(date_of_birth) = 10 THEN $written_day(date_of_birth) END AS born,
        CASE WHEN registration LIKE '____-__-__ __:__:__' AND $written_day(registration) IS NOT NULL
            THEN TRY_CAST(registration AS TIMESTAMP) END AS registered
    FROM current_customers
) c
