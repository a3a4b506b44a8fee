SELECT payment_month AS year_month, customer_id, count(*) AS total_payments,
       sum(amount)::DECIMAL(22, 2) AS total_amount,
       avg(amount)::DECIMAL(30, 10)::DECIMAL(22, 2) AS avg_payment
FROM loaded_payments
GROUP BY ALL
