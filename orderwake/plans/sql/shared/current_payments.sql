SELECT *, $amount(amount) AS money, payment_status IS NOT DISTINCT FROM 'PAID' AS is_paid
FROM payment_versions
WHERE age = 1 AND _is_deleted IS NOT TRUE
