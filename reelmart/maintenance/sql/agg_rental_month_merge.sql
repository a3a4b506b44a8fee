WITH earlier AS (
    SELECT rental_month, film_id, store_id, count(DISTINCT rental_id) AS rentals,
           sum(amount) AS paid
    FROM (FROM loaded_rentals WHERE last_update < '2024-12-01')
    LEFT JOIN (FROM loaded_payments WHERE last_update < '2024-12-01') USING (rental_id)
    GROUP BY ALL
),
restated AS (
    SELECT rental_month, film_id, store_id, count(*) AS rentals, sum(paid) AS paid
    FROM rental_totals
    GROUP BY ALL
)
SELECT rental_month AS year_month, film_id, store_id, r.rentals AS rental_count,
       r.paid::DECIMAL(22, 2) AS revenue,
       CASE WHEN e.rentals IS NULL THEN 'inserted'
            WHEN e.rentals <> r.rentals OR e.paid IS DISTINCT FROM r.paid THEN 'updated'
            ELSE 'kept' END AS action
FROM restated r
LEFT JOIN earlier e USING (rental_month, film_id, store_id)
