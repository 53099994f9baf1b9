WITH RECURSIVE bought AS (
    SELECT DISTINCT 'c' || customer_id AS customer, 'p' || product_id AS product
    FROM current_orders
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), arcs AS (
    SELECT *, count(*) OVER (PARTITION BY giver) AS degree, count(DISTINCT giver) OVER () AS nodes
    FROM (SELECT customer AS giver, product AS taker FROM bought UNION ALL SELECT product, customer FROM bought)
), scores AS (
    SELECT DISTINCT 0 AS step, giver AS node, degree AS buyers, CAST(1 / nodes AS DOUBLE) AS score FROM arcs
    UNION ALL
    SELECT step + 1, taker, count(*), 0.15 / nodes + 0.85 * sum(score / degree)
    FROM scores
    JOIN arcs ON giver = node
    WHERE step < 10
    GROUP BY step, taker, nodes
)
SELECT substr(node, 2) AS product_id, buyers, score FROM scores WHERE step = 10 AND node LIKE 'p%'
