WITH rented AS (SELECT customer_id, count(*) AS rentals FROM loaded_rentals GROUP BY ALL)
SELECT customer_id, customer_name, city, country, coalesce(rentals, 0) AS rental_count,
       sum(amount * coalesce(rentals, 1))::DECIMAL(38, 2) AS lifetime_value,
       max(payment_date::DATE) FILTER (payment_date::DATE IN (FROM calendar_days))
           AS last_payment_date,
       avg(amount)::DECIMAL(30, 11)::DECIMAL(16, 6) AS avg_payment
FROM described_customers
LEFT JOIN rented USING (customer_id)
LEFT JOIN payments USING (customer_id)
GROUP BY ALL
