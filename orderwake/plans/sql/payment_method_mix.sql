SELECT
    $day(date) AS payment_day,
    payment_method,
    count(*) AS payments,
    count(*) FILTER (is_paid) AS paid_payments,
    paid_payments / payments AS paid_rate,
    $total(CASE WHEN is_paid THEN money END) AS paid_amount,
    $total(CASE WHEN NOT is_paid THEN money END) AS open_amount
FROM current_payments
GROUP BY 1, 2
