SELECT
    courier,
    pick_up,
    count(*) AS shipments,
    count(transit_hours) AS timed_shipments,
    list_sort(list(transit_hours))[(timed_shipments + 1) // 2] AS p50_hours,
    list_sort(list(transit_hours))[(9 * timed_shipments + 9) // 10] AS p90_hours,
    CAST(avg($amount(shipping_cost)) AS DOUBLE) AS avg_cost
FROM shipment_transits
GROUP BY courier, pick_up
