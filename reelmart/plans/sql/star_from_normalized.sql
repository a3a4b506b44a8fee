WITH film_trade AS (
    SELECT film_id, count(DISTINCT rental_id) AS rented, sum(amount) AS paid
    FROM (FROM rentals SEMI JOIN rental_customers USING (customer_id))
    JOIN (FROM inventory SEMI JOIN stores USING (store_id)) USING (inventory_id)
    LEFT JOIN loaded_payments USING (rental_id)
    GROUP BY film_id
)
SELECT category_id, name AS category_name, count(film_id) AS film_count,
       coalesce(sum(rented), 0)::BIGINT AS rental_count,
       coalesce(sum(paid), 0)::DECIMAL(22, 2) AS revenue
FROM categories
LEFT JOIN (FROM film_categories SEMI JOIN film_rows USING (film_id)) USING (category_id)
LEFT JOIN film_trade USING (film_id)
GROUP BY ALL
