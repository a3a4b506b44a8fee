SELECT p.payment_id AS payment_key, p.payment_id,
       strftime(p.payment_date, '%Y%m%d')::INT AS payment_date_id,
       p.customer_id, r.rental_id, p.amount
FROM loaded_payments p
LEFT JOIN loaded_rentals r ON r.rental_id = p.rental_id
