SELECT rental_month AS year_month, film_id, store_id, count(*) AS rental_count,
       sum(paid)::DECIMAL(22, 2) AS revenue,
       avg(days_rented)::DECIMAL(30, 10)::DECIMAL(22, 2) AS avg_rental_days
FROM rental_totals
GROUP BY ALL
