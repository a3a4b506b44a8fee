WITH rented AS (
    SELECT customer_id, count(rental_id) AS rental_count, count(DISTINCT film_id) AS film_count
    FROM rental_customers LEFT JOIN loaded_rentals USING (customer_id)
    GROUP BY customer_id
)
SELECT rented.*, count(payment_id) AS payment_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
       count(*) FILTER (rental_id IN (SELECT rental_id FROM loaded_rentals)) AS linked_payments
FROM rented
LEFT JOIN payments USING (customer_id)
GROUP BY ALL
