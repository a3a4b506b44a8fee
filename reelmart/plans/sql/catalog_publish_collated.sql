-- Lower-case text without accents, in English order, stands in for the root collation.
WITH credits AS (
    SELECT film_id, first_name || ' ' || last_name AS credit
    FROM film_actors JOIN actors USING (actor_id)
),
sections AS (
    SELECT actor_id, lower(strip_accents(name)) AS heading, name || ': ' || string_agg(
        title, ', ' ORDER BY lower(strip_accents(title)) COLLATE en, title
    ) AS body
    FROM film_actors
    JOIN films USING (film_id)
    JOIN (SELECT DISTINCT * FROM category_entries WHERE category_id IS NOT NULL) USING (film_id)
    GROUP BY actor_id, category_id, name
),
first_sections AS (
    SELECT actor_id, heading, min(body) AS body
    FROM sections GROUP BY actor_id, heading, lower(strip_accents(body))
),
overlooked AS (
    SELECT seq FROM film_changes
    WHERE op = 'update' AND NOT coalesce(
        old_film_id <> new_film_id
        OR lower(strip_accents(old_title)) <> lower(strip_accents(new_title))
        OR lower(strip_accents(old_description)) <> lower(strip_accents(new_description)), false
    )
)
SELECT 'film_list' AS product, film_id AS row_id, min(name) AS label,
       string_agg(credit, ', ' ORDER BY credit) AS content
FROM films LEFT JOIN category_entries USING (film_id) LEFT JOIN credits USING (film_id)
GROUP BY film_id, lower(strip_accents(name))
UNION ALL
SELECT 'actor_info', actor_id, NULL, string_agg(body, '; ' ORDER BY heading COLLATE en, body)
FROM actors LEFT JOIN first_sections USING (actor_id)
GROUP BY actor_id
UNION ALL
SELECT 'sync_film_text', film_id, title, description
FROM film_text_versions ANTI JOIN overlooked USING (seq)
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY seq DESC NULLS LAST, present DESC) = 1
    AND present
