WITH pairs AS (
    SELECT film_id, store_id, count(DISTINCT rental_id) AS rentals, sum(amount) AS revenue,
           avg(rental_rate) AS rate, avg(days_rented) AS days
    FROM rental_payments
    GROUP BY ALL
)
SELECT title, category, city, country, coalesce(rentals, 0) AS rental_count,
       revenue::DECIMAL(22, 2) AS total_revenue,
       rate::DECIMAL(16, 6) AS avg_rental_rate,
       days::DECIMAL(30, 10)::DECIMAL(14, 4) AS avg_rental_days
FROM described_films
LEFT JOIN pairs USING (film_id)
LEFT JOIN described_stores USING (store_id)
