SELECT s.* EXCLUDE (address), count(DISTINCT rental_id) AS total_rentals,
       sum(amount)::DECIMAL(22, 2) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers,
       avg(amount)::DECIMAL(30, 11)::DECIMAL(16, 6) AS avg_transaction_value
FROM described_stores s
LEFT JOIN rental_payments USING (store_id)
GROUP BY ALL
