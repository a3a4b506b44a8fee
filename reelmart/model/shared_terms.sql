WITH
-- Rentals whose copy and film exist.
film_rentals AS (
    SELECT r.*, i.film_id, i.store_id, f.rental_rate, f.rental_duration, f.replacement_cost,
           (r.return_date::DATE - r.rental_date::DATE)::INT AS days_rented,
           greatest(days_rented::BIGINT - f.rental_duration, 0) AS late_days,
           strftime(r.rental_date, '%Y%m')::INT AS rental_month
    FROM rentals r
    JOIN inventory i USING (inventory_id)
    JOIN films f USING (film_id)
),
-- The rows that reach the star's facts.
loaded_rentals AS (
    SELECT * FROM film_rentals
    WHERE customer_id IN (SELECT customer_id FROM rental_customers)
      AND store_id IN (SELECT store_id FROM stores)
),
loaded_payments AS (
    SELECT *, strftime(payment_date, '%Y%m')::INT AS payment_month FROM payments
    WHERE customer_id IN (SELECT customer_id FROM rental_customers)
),
-- One row per loaded rental and payment for it, or one without an amount if it is unpaid.
rental_payments AS (
    SELECT r.*, p.amount FROM loaded_rentals r LEFT JOIN loaded_payments p USING (rental_id)
),
-- One row per loaded rental with the sum of its payments.
rental_totals AS (
    SELECT r.*, (SELECT sum(amount) FROM loaded_payments p WHERE p.rental_id = r.rental_id) AS paid
    FROM loaded_rentals r
),
calendar_days AS (
    SELECT unnest(generate_series(
        min(rental_date)::DATE,
        coalesce(max(return_date), (SELECT max(payment_date) FROM payments))::DATE,
        INTERVAL 1 DAY
    ))::DATE AS full_date
    FROM rentals
),
category_entries AS (
    SELECT film_id, entry.category_id, entry.name
    FROM (SELECT film_id, unnest(categories) AS entry FROM films)
    WHERE entry.name IS NOT NULL
),
described_films AS (
    SELECT f.*, (
        SELECT string_agg(DISTINCT name, ', ' ORDER BY name)
        FROM category_entries e WHERE e.film_id = f.film_id
    ) AS category
    FROM films f
),
described_customers AS (
    SELECT c.*, c.first_name || ' ' || c.last_name AS customer_name,
           a.address, a.postal_code, a.phone, a.city, a.country
    FROM rental_customers c LEFT JOIN addresses a USING (address_id)
),
described_stores AS (
    SELECT s.store_id, a.address, a.city, a.country, (
        SELECT first_name || ' ' || last_name FROM staff WHERE staff_id = s.manager_staff_id
    ) AS manager_name
    FROM stores s LEFT JOIN addresses a USING (address_id)
),
known_roles AS (
    SELECT actor_id, film_id FROM film_actors
    WHERE actor_id IN (SELECT actor_id FROM actors) AND film_id IN (SELECT film_id FROM films)
),
-- What was charged to each account and what was paid into it.
ledger AS (
    SELECT customer_id, rental_date AS posted_at, rental_rate AS fee, late_days, 0 AS paid
    FROM film_rentals
    UNION ALL
    SELECT customer_id, payment_date, 0, 0, amount FROM payments
),
accepted_updates AS (
    SELECT DISTINCT * FROM customer_updates
    WHERE store_id IS NOT NULL AND address_id IS NOT NULL
      AND active IS NOT NULL AND create_date IS NOT NULL
      AND length(first_name) <= 45 AND length(last_name) <= 45
      AND coalesce(length(email), 0) <= 50
),
-- Every state of a film's text. The shop's triggers pass on only the `triggered` ones.
film_text_versions AS (
    WITH real_updates AS (
        SELECT *, coalesce(old_film_id <> new_film_id OR old_title <> new_title
                           OR old_description <> new_description, false) AS triggered
        FROM film_changes
        WHERE op = 'update' AND old_film_id IS NOT NULL AND new_film_id IS NOT NULL
          AND (old_film_id <> new_film_id OR old_title IS DISTINCT FROM new_title
               OR old_description IS DISTINCT FROM new_description)
    )
    SELECT film_id, title, description, NULL::BIGINT AS seq, true AS present, true AS triggered
    FROM films
    UNION ALL
    SELECT new_film_id, new_title, new_description, seq, true, true
    FROM film_changes WHERE op = 'insert' AND new_film_id IS NOT NULL
    UNION ALL
    SELECT old_film_id, NULL, NULL, seq, false, true FROM film_changes WHERE op = 'delete'
    UNION ALL
    SELECT old_film_id, NULL, NULL, seq, false, triggered FROM real_updates
    UNION ALL
    SELECT new_film_id, new_title, new_description, seq, true, triggered FROM real_updates
),
-- The export's lookups and their four tables. `spelling` stands in for the root collation, which
-- treats a stroke through a letter as an accent.
spelled_lookups AS (
    SELECT *, translate(lower(strip_accents(name)), 'łø', 'lo') AS spelling FROM lookups
),
countries AS (
    SELECT lookup_id AS country_id, name AS country, spelling
    FROM spelled_lookups WHERE kind = 'countries'
),
cities AS (
    SELECT lookup_id AS city_id, name AS city, country_id, spelling
    FROM spelled_lookups WHERE kind = 'cities'
),
languages AS (
    SELECT lookup_id AS language_id, name, spelling FROM spelled_lookups WHERE kind = 'languages'
),
categories AS (
    SELECT lookup_id AS category_id, name, spelling FROM spelled_lookups WHERE kind = 'categories'
),
film_words AS (
    SELECT film_id, lower(unnest(regexp_extract_all(title, '[\p{L}\p{N}]+'))) AS word,
           true AS in_title
    FROM films
    UNION ALL
    SELECT film_id, lower(unnest(regexp_extract_all(description, '[\p{L}\p{N}]+'))), false
    FROM films
)
