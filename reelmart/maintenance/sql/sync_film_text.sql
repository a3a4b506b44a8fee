SELECT film_id, title, description
FROM film_text_versions
WHERE triggered
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY seq DESC NULLS LAST, present DESC) = 1
    AND present
