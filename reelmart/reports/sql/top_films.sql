SELECT row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, film_id, store_id)::INT AS position,
       title, category, count(DISTINCT rental_id) AS rental_count,
       sum(amount)::DECIMAL(22, 2) AS total_revenue,
       avg(days_rented)::DECIMAL(30, 10)::DECIMAL(14, 4) AS avg_rental_days
FROM described_films
LEFT JOIN rental_payments USING (film_id)
GROUP BY film_id, store_id, title, category
QUALIFY position <= 5
