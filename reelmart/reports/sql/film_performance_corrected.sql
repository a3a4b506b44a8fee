SELECT film_id, title, count(rental_id) AS rental_count, count(DISTINCT store_id) AS store_count,
       sum(paid)::DECIMAL(22, 2) AS total_revenue,
       avg(days_rented)::DECIMAL(30, 10)::DECIMAL(14, 4) AS avg_rental_days,
       if(sum(paid) IS NULL, NULL, rank() OVER (ORDER BY sum(paid) DESC NULLS LAST)) AS revenue_rank
FROM films
LEFT JOIN rental_totals USING (film_id)
GROUP BY film_id, title
