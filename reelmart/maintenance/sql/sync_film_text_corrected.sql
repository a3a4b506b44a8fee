WITH repaired AS (
    SELECT DISTINCT ON (film_id) * FROM film_text_versions
    ORDER BY seq DESC NULLS LAST, present DESC
),
mirrored AS (
    SELECT DISTINCT ON (film_id) * FROM film_text_versions WHERE triggered
    ORDER BY seq DESC NULLS LAST, present DESC
)
SELECT film_id, r.title, r.description,
       m.present IS NOT TRUE OR m.title IS DISTINCT FROM r.title
           OR m.description IS DISTINCT FROM r.description AS was_stale
FROM repaired r
LEFT JOIN mirrored m USING (film_id)
WHERE r.present
