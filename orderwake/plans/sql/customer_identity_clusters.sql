WITH RECURSIVE marks AS (
    SELECT customer_id, unnest([
        'email:' || nullif(translate(
            regexp_replace(email, '^ +| +$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), ''),
        'phone:' || nullif(regexp_replace(phone, '^ +| +$', '', 'g'), ''),
        'token:' || nullif(regexp_replace(name_id, '^ +| +$', '', 'g'), '')
    ]) AS mark
    FROM current_customers
), neighbours AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS another FROM marks a JOIN marks b USING (mark)
), reachable AS (
    SELECT customer_id, customer_id AS reached FROM current_customers
    UNION
    SELECT customer_id, another FROM reachable JOIN neighbours ON one = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY customer_id
