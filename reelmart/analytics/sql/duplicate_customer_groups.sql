WITH RECURSIVE plain AS (
    SELECT customer_id, nullif(lower(trim(email, ' ')), '') AS email,
           (address_id, lower(trim(first_name, ' ')), lower(trim(last_name, ' '))) AS resident
    FROM rental_customers
),
links AS (
    SELECT a.customer_id AS here, b.customer_id AS there FROM plain a JOIN plain b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM plain a JOIN plain b USING (resident)
),
reach AS (
    FROM links
    UNION
    SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there
)
SELECT here AS customer_id, min(there) AS person_id, count(*) AS account_count,
       coalesce(sum(paid), 0)::DECIMAL(22, 2) AS person_paid
FROM reach
LEFT JOIN (SELECT customer_id AS there, sum(amount) AS paid FROM payments GROUP BY ALL)
    USING (there)
GROUP BY here
