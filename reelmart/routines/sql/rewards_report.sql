SELECT * FROM rental_customers
WHERE customer_id IN (
    SELECT customer_id FROM loaded_payments
    WHERE payment_month = 202406
    GROUP BY customer_id
    HAVING count(*) > 4 AND sum(amount) > 12.00
)
