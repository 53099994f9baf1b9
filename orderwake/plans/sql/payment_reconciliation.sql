SELECT
    coalesce(o.order_id, p.order_id) AS order_id,
    net AS total_amount,
    count(p.payment_id) AS payments,
    count(*) FILTER (is_paid) AS paid_payments,
    $total(CASE WHEN is_paid THEN money END) AS paid_amount,
    net - paid_amount AS balance,
    CASE
        WHEN o.order_id IS NULL THEN 'no_order'
        WHEN payments = 0 THEN 'no_payment'
        WHEN paid_payments = 0 THEN 'pending'
        WHEN net IS NULL OR bool_or(is_paid AND money IS NULL) THEN 'unreadable'
        WHEN balance = 0 THEN 'settled'
        WHEN balance > 0 THEN 'underpaid'
        ELSE 'overpaid'
    END AS status
FROM current_orders o
FULL JOIN (FROM current_payments WHERE order_id IS NOT NULL) p ON p.order_id = o.order_id
GROUP BY o.order_id, p.order_id, net
