WITH credits AS (
    SELECT film_id, first_name || ' ' || last_name AS credit
    FROM film_actors JOIN actors USING (actor_id)
)
SELECT film_id AS fid, title, description, name AS category, rental_rate AS price, length, rating,
       string_agg(credit, ', ' ORDER BY credit) AS actors
FROM films
LEFT JOIN category_entries USING (film_id)
LEFT JOIN credits USING (film_id)
GROUP BY ALL
