WITH states AS (
    SELECT customer_id, store_id, address_id, active, create_date AS valid_from, NULL AS seq
    FROM rental_customers
    UNION ALL
    SELECT customer_id, store_id, address_id, active, changed_at, seq FROM accepted_updates
),
versions AS (
    FROM states
    QUALIFY (store_id, address_id, active) IS DISTINCT FROM
        lag((store_id, address_id, active)) OVER (PARTITION BY customer_id ORDER BY seq NULLS FIRST)
)
SELECT customer_id, (row_number() OVER account)::INT AS version, store_id, address_id, active,
       valid_from, lead(valid_from) OVER account AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW account AS (PARTITION BY customer_id ORDER BY seq NULLS FIRST)
