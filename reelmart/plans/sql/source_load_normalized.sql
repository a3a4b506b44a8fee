SELECT 'address' AS item, address_id AS row_id, city, country
FROM address_rows LEFT JOIN cities USING (city_id) LEFT JOIN countries USING (country_id)
UNION ALL BY NAME
SELECT 'film' AS item, film_id AS row_id,
       (SELECT name FROM languages WHERE language_id = f.language_id) AS language_name,
       (SELECT name FROM languages WHERE language_id = f.original_language_id)
           AS original_language_name,
       (SELECT string_agg(category_id || ':' || name, '|' ORDER BY category_id)
        FROM film_categories JOIN categories USING (category_id)
        WHERE film_id = f.film_id) AS categories
FROM film_rows f
UNION ALL BY NAME (
    SELECT 'film_texts' AS item, count(*) AS row_count FROM film_rows
    UNION ALL SELECT 'countries', count(*) FROM countries
    UNION ALL SELECT 'cities', count(*) FROM cities
    UNION ALL SELECT 'languages', count(*) FROM languages
    UNION ALL SELECT 'categories', count(*) FROM categories
    UNION ALL SELECT 'address_rows', count(*) FROM address_rows
    UNION ALL SELECT 'film_rows', count(*) FROM film_rows
    UNION ALL SELECT 'film_categories', count(*) FROM film_categories
    UNION ALL SELECT 'stores', count(*) FROM stores
    UNION ALL SELECT 'staff', count(*) FROM staff
    UNION ALL SELECT 'rental_customers', count(*) FROM rental_customers
    UNION ALL SELECT 'actors', count(*) FROM actors
    UNION ALL SELECT 'film_actors', count(*) FROM film_actors
    UNION ALL SELECT 'inventory', count(*) FROM inventory
    UNION ALL SELECT 'rentals', count(*) FROM rentals
    UNION ALL SELECT 'payments', count(*) FROM payments
)
