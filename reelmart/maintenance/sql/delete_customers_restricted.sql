SELECT customer_id,
       (SELECT count(*) FROM rentals r WHERE r.customer_id = c.customer_id) AS rental_refs,
       (SELECT count(*) FROM payments p WHERE p.customer_id = c.customer_id) AS payment_refs,
       customer_id NOT IN (SELECT customer_id FROM rentals UNION SELECT customer_id FROM payments)
           AS deleted
FROM rental_customers c
WHERE NOT active
