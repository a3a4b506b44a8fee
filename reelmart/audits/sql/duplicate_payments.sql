SELECT payment_id, lag(payment_id) OVER same_charge AS previous_payment_id,
       customer_id, rental_id, amount
FROM payments
WHERE rental_id IS NOT NULL AND amount > 0
WINDOW same_charge AS (
    PARTITION BY customer_id, rental_id, amount ORDER BY payment_date, payment_id
)
QUALIFY payment_date <= lag(payment_date) OVER same_charge + INTERVAL 120 SECONDS
