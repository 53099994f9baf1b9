WITH audited AS (
    SELECT order_id, gross, stored_subtotal, rebate, net,
        CAST(stored_subtotal AS DECIMAL(38, 2)) - rebate AS expected_net,
        CAST(trunc(stored_subtotal) AS BIGINT) // 5 AS rebate_limit,
        gross IS NOT NULL AND expected_net IS NOT NULL AND net IS NOT NULL AS readable
    FROM current_orders
)
SELECT order_id, 'unreadable' AS rule,
    CAST(NULL AS DECIMAL(38, 2)) AS expected, CAST(NULL AS DECIMAL(38, 2)) AS actual
FROM audited WHERE NOT readable
UNION ALL
SELECT order_id, 'subtotal', gross, stored_subtotal FROM audited WHERE readable AND gross <> stored_subtotal
UNION ALL
SELECT order_id, 'total', expected_net, net FROM audited WHERE readable AND expected_net <> net
UNION ALL
SELECT order_id, 'discount', rebate_limit, rebate
FROM audited WHERE readable AND (rebate < 0 OR rebate > rebate_limit)
