WITH payers AS (
    SELECT customer_id, max(payment_date)::DATE AS last_payment_date, count(*) AS payment_count,
           sum(amount)::DECIMAL(22, 2) AS total_amount, count(*) OVER () AS n
    FROM loaded_payments
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY last_payment_date) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY payment_count) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // n)::INT AS money_score
FROM payers
