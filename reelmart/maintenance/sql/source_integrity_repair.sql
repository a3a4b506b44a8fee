WITH RECURSIVE declared (table_name, place, column_name, parent_table) AS (
    VALUES ('cities', 1, 'country_id', 'countries'),
           ('address_rows', 1, 'city_id', 'cities'),
           ('film_rows', 1, 'language_id', 'languages'),
           ('film_rows', 2, 'original_language_id', 'languages'),
           ('stores', 1, 'manager_staff_id', 'staff'),
           ('stores', 2, 'address_id', 'address_rows'),
           ('staff', 1, 'store_id', 'stores'),
           ('staff', 2, 'address_id', 'address_rows'),
           ('rental_customers', 1, 'store_id', 'stores'),
           ('rental_customers', 2, 'address_id', 'address_rows'),
           ('inventory', 1, 'film_id', 'film_rows'),
           ('inventory', 2, 'store_id', 'stores'),
           ('rentals', 1, 'inventory_id', 'inventory'),
           ('rentals', 2, 'customer_id', 'rental_customers'),
           ('rentals', 3, 'staff_id', 'staff'),
           ('payments', 1, 'rental_id', 'rentals'),
           ('payments', 2, 'customer_id', 'rental_customers'),
           ('payments', 3, 'staff_id', 'staff'),
           ('film_actors', 1, 'actor_id', 'actors'),
           ('film_actors', 2, 'film_id', 'film_rows'),
           ('film_categories', 1, 'film_id', 'film_rows'),
           ('film_categories', 2, 'category_id', 'categories')
),
-- Every row with its key, and its references in the order of `place`.
all_rows (table_name, id, targets) AS (
    SELECT 'countries', [country_id], [] FROM countries
    UNION ALL SELECT 'cities', [city_id], [country_id] FROM cities
    UNION ALL SELECT 'languages', [language_id], [] FROM languages
    UNION ALL SELECT 'categories', [category_id], [] FROM categories
    UNION ALL SELECT 'address_rows', [address_id], [city_id] FROM address_rows
    UNION ALL SELECT 'film_rows', [film_id], [language_id, original_language_id] FROM film_rows
    UNION ALL SELECT 'stores', [store_id], [manager_staff_id, address_id] FROM stores
    UNION ALL SELECT 'staff', [staff_id], [store_id, address_id] FROM staff
    UNION ALL SELECT 'rental_customers', [customer_id], [store_id, address_id] FROM rental_customers
    UNION ALL SELECT 'actors', [actor_id], [] FROM actors
    UNION ALL SELECT 'inventory', [inventory_id], [film_id, store_id] FROM inventory
    UNION ALL SELECT 'rentals', [rental_id], [inventory_id, customer_id, staff_id] FROM rentals
    UNION ALL SELECT 'payments', [payment_id], [rental_id, customer_id, staff_id] FROM payments
    UNION ALL SELECT 'film_actors', [actor_id, film_id], [actor_id, film_id] FROM film_actors
    UNION ALL SELECT 'film_categories', [film_id, category_id], [film_id, category_id]
              FROM film_categories
),
links AS (
    SELECT table_name, id, column_name, parent_table, [targets[place]] AS parent_id
    FROM all_rows JOIN declared USING (table_name) WHERE targets[place] IS NOT NULL
),
orphans AS (
    SELECT * FROM links l ANTI JOIN all_rows p ON p.table_name = parent_table AND p.id = parent_id
),
set_aside AS (
    SELECT table_name, id FROM orphans WHERE parent_table <> 'rentals'
    UNION
    SELECT l.table_name, l.id
    FROM links l JOIN set_aside p ON p.table_name = parent_table AND p.id = parent_id
    WHERE parent_table <> 'rentals'
),
orphan_counts AS (
    SELECT table_name, column_name, count(*) AS found, count(DISTINCT parent_id) AS different
    FROM orphans GROUP BY ALL
),
dependent_counts AS (
    SELECT l.table_name, column_name, count(*) AS dependents
    FROM links l JOIN set_aside p ON p.table_name = parent_table AND p.id = parent_id GROUP BY ALL
),
kept_counts AS (
    SELECT table_name, count(*) AS kept
    FROM all_rows ANTI JOIN set_aside USING (table_name, id) GROUP BY ALL
)
SELECT table_name, column_name, parent_table, coalesce(found, 0) AS orphan_rows,
       coalesce(different, 0) AS orphan_keys, coalesce(dependents, 0) AS dependent_rows,
       coalesce(kept, 0) AS rows_kept
FROM declared
LEFT JOIN orphan_counts USING (table_name, column_name)
LEFT JOIN dependent_counts USING (table_name, column_name)
LEFT JOIN kept_counts USING (table_name)
