SELECT rental_month AS year_month, film_id, store_id,
       count(DISTINCT rental_id) AS rental_count,
       sum(amount)::DECIMAL(22, 2) AS revenue,
       avg(coalesce(days_rented, 0))::DECIMAL(30, 10)::DECIMAL(22, 2) AS avg_rental_days
FROM rental_payments
WHERE rental_date::DATE IN (FROM calendar_days)
GROUP BY ALL
