SELECT rental_id AS rental_key, rental_id,
       strftime(rental_date, '%Y%m%d')::INT AS rental_date_id,
       strftime(return_date, '%Y%m%d')::INT AS return_date_id,
       customer_id, film_id, store_id, days_rented, rental_rate
FROM loaded_rentals
