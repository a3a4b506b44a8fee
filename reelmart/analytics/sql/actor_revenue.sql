WITH takings AS (
    SELECT film_id, count(DISTINCT rental_id) AS rentals, sum(amount) AS paid
    FROM film_rentals LEFT JOIN payments USING (rental_id)
    GROUP BY film_id
),
credits AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS cast_size FROM known_roles)
SELECT actor_id, count(film_id) AS film_count, coalesce(sum(rentals), 0)::BIGINT AS rental_count,
       coalesce(sum(paid), 0)::DECIMAL(22, 2) AS revenue,
       coalesce(sum(paid / cast_size), 0)::DOUBLE AS shared_revenue
FROM actors
LEFT JOIN credits USING (actor_id)
LEFT JOIN takings USING (film_id)
GROUP BY actor_id
