WITH sections AS (
    SELECT DISTINCT actor_id, name, name || ': ' || string_agg(title, ', ' ORDER BY title) AS body
    FROM film_actors
    JOIN films USING (film_id)
    JOIN (SELECT DISTINCT * FROM category_entries WHERE category_id IS NOT NULL) USING (film_id)
    GROUP BY actor_id, category_id, name
)
SELECT actor_id, first_name, last_name, string_agg(body, '; ' ORDER BY name, body) AS film_info
FROM actors
LEFT JOIN sections USING (actor_id)
GROUP BY ALL
