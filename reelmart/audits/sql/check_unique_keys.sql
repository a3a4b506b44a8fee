SELECT *, count(*) AS n_rows
FROM (
    SELECT 'payments', 'payment_id', payment_id::VARCHAR FROM payments
    UNION ALL SELECT 'rentals', 'rental_id', rental_id FROM rentals
    UNION ALL SELECT 'inventory', 'inventory_id', inventory_id FROM inventory
    UNION ALL SELECT 'rental_customers', 'customer_id', customer_id FROM rental_customers
    UNION ALL SELECT 'addresses', 'address_id', address_id FROM addresses
    UNION ALL SELECT 'stores', 'store_id', store_id FROM stores
    UNION ALL SELECT 'stores', 'manager_staff_id', manager_staff_id FROM stores
    UNION ALL SELECT 'staff', 'staff_id', staff_id FROM staff
    UNION ALL SELECT 'films', 'film_id', film_id FROM films
    UNION ALL SELECT 'actors', 'actor_id', actor_id FROM actors
    UNION ALL SELECT 'film_actors', 'actor_id,film_id', actor_id || '|' || film_id FROM film_actors
    UNION ALL SELECT 'film_changes', 'seq', seq FROM film_changes
    UNION ALL SELECT 'customer_updates', 'seq', seq FROM customer_updates
    UNION ALL
    SELECT 'rentals', 'rental_date,inventory_id,customer_id',
           concat_ws('|', strftime(rental_date, '%Y-%m-%d %H:%M:%S.%f'), inventory_id, customer_id)
    FROM rentals
) held (table_name, key_columns, key_value)
GROUP BY ALL
HAVING count(*) > 1
