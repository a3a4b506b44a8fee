WITH rented AS (SELECT customer_id, count(*) AS rentals FROM loaded_rentals GROUP BY ALL)
SELECT row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, customer_id)::INT AS position,
       customer_name, coalesce(rentals, 0) AS rental_count,
       sum(amount)::DECIMAL(22, 2) AS lifetime_value,
       avg(amount)::DECIMAL(30, 11)::DECIMAL(16, 6) AS avg_payment
FROM described_customers
LEFT JOIN rented USING (customer_id)
LEFT JOIN payments USING (customer_id)
GROUP BY customer_id, customer_name, rentals
QUALIFY position <= 5
