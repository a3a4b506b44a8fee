WITH versions AS (
    SELECT *, struct_pack(store_id, first_name, last_name, email, address_id, active, create_date)
                  AS content
    FROM (
        FROM rental_customers
        UNION ALL BY NAME
        SELECT * RENAME (changed_at AS last_update) FROM accepted_updates
    )
),
real_changes AS (
    FROM versions
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY customer_id ORDER BY seq NULLS FIRST)
)
SELECT DISTINCT ON (customer_id) * EXCLUDE (seq, content)
FROM real_changes
ORDER BY seq DESC NULLS LAST
