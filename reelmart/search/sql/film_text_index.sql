SELECT word, film_id, count(*) FILTER (in_title) AS title_hits,
       count(*) FILTER (NOT in_title) AS description_hits
FROM film_words
GROUP BY ALL
