SELECT row_number() OVER (ORDER BY count(*) DESC, film_id)::INT AS position,
       film_id, title, count(*) AS hits
FROM film_words
JOIN films USING (film_id)
WHERE word IN ('harbor', 'lantern')
GROUP BY film_id, title
QUALIFY position <= 20
