WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY film_id) AS checkouts
    FROM (
        SELECT DISTINCT (customer_id, staff_id, rental_date) AS checkout, film_id FROM film_rentals
    )
)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS together,
       a.checkouts AS checkouts_a, b.checkouts AS checkouts_b,
       count(*) * (SELECT count(DISTINCT checkout) FROM contents) / (a.checkouts * b.checkouts)
           AS lift
FROM contents a
JOIN contents b ON a.checkout = b.checkout AND a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.checkouts, b.checkouts
HAVING count(*) >= 2
