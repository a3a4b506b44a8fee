SELECT payment_id, customer_id, rental_id, amount::DECIMAL(5, 2) AS amount, payment_date,
       strftime(payment_date, '%Y%m')::INT AS year_month
FROM payments p
WHERE abs(p.amount) <= 999.99
