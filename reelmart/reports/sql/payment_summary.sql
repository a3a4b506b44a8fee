SELECT payment_id, first_name AS customer_first_name, last_name AS customer_last_name,
       city, country, payment_date::DATE AS payment_date, amount,
       if(rental_id IN (SELECT rental_id FROM loaded_rentals), 'Rental', 'Other') AS payment_type
FROM payments p
JOIN described_customers USING (customer_id)
WHERE p.payment_date::DATE IN (FROM calendar_days)
