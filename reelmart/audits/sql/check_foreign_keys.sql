WITH used (table_name, column_name, parent_table, ids) AS (
    SELECT 'rental_customers', 'store_id', 'stores', list(store_id) FROM rental_customers
    UNION ALL
    SELECT 'rental_customers', 'address_id', 'addresses', list(address_id) FROM rental_customers
    UNION ALL SELECT 'staff', 'store_id', 'stores', list(store_id) FROM staff
    UNION ALL SELECT 'staff', 'address_id', 'addresses', list(address_id) FROM staff
    UNION ALL SELECT 'stores', 'manager_staff_id', 'staff', list(manager_staff_id) FROM stores
    UNION ALL SELECT 'stores', 'address_id', 'addresses', list(address_id) FROM stores
    UNION ALL SELECT 'film_actors', 'actor_id', 'actors', list(actor_id) FROM film_actors
    UNION ALL SELECT 'film_actors', 'film_id', 'films', list(film_id) FROM film_actors
    UNION ALL SELECT 'inventory', 'film_id', 'films', list(film_id) FROM inventory
    UNION ALL SELECT 'inventory', 'store_id', 'stores', list(store_id) FROM inventory
    UNION ALL SELECT 'rentals', 'inventory_id', 'inventory', list(inventory_id) FROM rentals
    UNION ALL SELECT 'rentals', 'customer_id', 'rental_customers', list(customer_id) FROM rentals
    UNION ALL SELECT 'rentals', 'staff_id', 'staff', list(staff_id) FROM rentals
    UNION ALL SELECT 'payments', 'rental_id', 'rentals', list(rental_id) FROM payments
    UNION ALL SELECT 'payments', 'customer_id', 'rental_customers', list(customer_id) FROM payments
    UNION ALL SELECT 'payments', 'staff_id', 'staff', list(staff_id) FROM payments
),
known (parent_table, id) AS (
    SELECT 'stores', store_id FROM stores
    UNION ALL SELECT 'addresses', address_id FROM addresses
    UNION ALL SELECT 'staff', staff_id FROM staff
    UNION ALL SELECT 'actors', actor_id FROM actors
    UNION ALL SELECT 'films', film_id FROM films
    UNION ALL SELECT 'inventory', inventory_id FROM inventory
    UNION ALL SELECT 'rental_customers', customer_id FROM rental_customers
    UNION ALL SELECT 'rentals', rental_id FROM rentals
),
orphans AS (
    FROM (SELECT * EXCLUDE (ids), unnest(ids) AS id FROM used)
    ANTI JOIN known USING (parent_table, id)
)
SELECT table_name, column_name, parent_table,
       count(id) AS orphan_rows, count(DISTINCT id) AS orphan_keys
FROM used
LEFT JOIN orphans USING (table_name, column_name, parent_table)
GROUP BY ALL
