SELECT table_name, rows_read, rows_read - rows_rejected AS rows_loaded, rows_rejected
FROM (
    SELECT 'payments', count(*), count(*) FILTER (abs(amount) > 999.99) FROM payments
    UNION ALL SELECT 'rentals', count(*), 0 FROM rentals
    UNION ALL SELECT 'inventory', count(*), 0 FROM inventory
    UNION ALL SELECT 'stores', count(*), 0 FROM stores
    UNION ALL SELECT 'film_actors', count(*), 0 FROM film_actors
    UNION ALL
    SELECT 'actors', count(*), count(*) FILTER (length(first_name) > 45 OR length(last_name) > 45)
    FROM actors
    UNION ALL
    SELECT 'rental_customers', count(*), count(*) FILTER (
        length(first_name) > 45 OR length(last_name) > 45 OR length(email) > 50
    ) FROM rental_customers
    UNION ALL
    SELECT 'staff', count(*), count(*) FILTER (
        length(first_name) > 45 OR length(last_name) > 45 OR length(email) > 50
        OR length(username) > 16 OR length(password) > 40
    ) FROM staff
    UNION ALL
    SELECT 'addresses', count(*), count(*) FILTER (
        greatest(length(address), length(address2), length(city), length(country)) > 50
        OR length(district) > 20 OR length(phone) > 20 OR length(postal_code) > 10
    ) FROM addresses
    UNION ALL
    SELECT 'films', count(*), count(*) FILTER (
        length(title) > 128 OR length(language_name) > 20 OR length(original_language_name) > 20
        OR abs(replacement_cost) > 999.99 OR abs(rental_rate) > 99.99
        OR rental_duration NOT BETWEEN 0 AND 255 OR length NOT BETWEEN 0 AND 65535
        OR release_year NOT BETWEEN 1901 AND 2155
        OR rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
        OR NOT list_has_all(
            ['Trailers', 'Commentaries', 'Deleted Scenes', 'Behind the Scenes'], special_features
        )
    ) FROM films
) counts (table_name, rows_read, rows_rejected)
