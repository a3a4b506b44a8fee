SELECT r.rental_id, c.first_name AS customer_first_name, c.last_name AS customer_last_name,
       title AS film_title, category, s.city, s.country,
       rental_date::DATE AS rental_date, days_rented, r.rental_rate
FROM loaded_rentals r
JOIN described_stores s USING (store_id)
JOIN described_films USING (film_id)
JOIN rental_customers c USING (customer_id)
WHERE r.rental_date::DATE IN (FROM calendar_days)
