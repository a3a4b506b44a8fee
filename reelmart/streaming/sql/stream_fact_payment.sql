SELECT payment_id, strftime(payment_date, '%Y%m%d')::INT AS payment_date_id, p.customer_id,
       r.rental_id, film_id, store_id, amount,
       if(r.rental_id IS NULL, 'Other', 'Rental') AS payment_type
FROM loaded_payments p
LEFT JOIN loaded_rentals r ON r.rental_id = p.rental_id
