WITH country_ids AS (
    SELECT country_id AS old_id, min(country_id) OVER (PARTITION BY spelling) AS new_id
    FROM countries
),
city_ids AS (
    SELECT city_id AS old_id,
           min(city_id) OVER (PARTITION BY spelling, coalesce(c.new_id, country_id)) AS new_id
    FROM cities LEFT JOIN country_ids c ON c.old_id = country_id
),
language_ids AS (
    SELECT language_id AS old_id, min(language_id) OVER (PARTITION BY spelling) AS new_id
    FROM languages
),
category_ids AS (
    SELECT category_id AS old_id, min(category_id) OVER (PARTITION BY spelling) AS new_id
    FROM categories
),
followed AS (
    SELECT 'cities' AS table_name, 'country_id' AS column_name, city_id AS row_id, old_id, new_id,
           city_id NOT IN (SELECT new_id FROM city_ids) AS removed
    FROM cities JOIN country_ids ON old_id = country_id
    UNION ALL
    SELECT 'address_rows', 'city_id', address_id, old_id, new_id, false
    FROM address_rows JOIN city_ids ON old_id = city_id
    UNION ALL
    SELECT 'film_rows', 'language_id', film_id, old_id, new_id, false
    FROM film_rows JOIN language_ids ON old_id = language_id
    UNION ALL
    SELECT 'film_rows', 'original_language_id', film_id, old_id, new_id, false
    FROM film_rows JOIN language_ids ON old_id = original_language_id
    UNION ALL
    SELECT 'film_categories', 'category_id', film_id, old_id, new_id,
           old_id > min(old_id) OVER (PARTITION BY film_id, new_id)
    FROM film_categories JOIN category_ids ON old_id = category_id
)
SELECT * FROM followed WHERE old_id <> new_id
