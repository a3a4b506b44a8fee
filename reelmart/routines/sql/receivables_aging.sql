WITH charges AS (
    SELECT customer_id, rental_id, rental_date, greatest(rental_rate + late_days, 0) AS charge
    FROM film_rentals SEMI JOIN rental_customers USING (customer_id)
    WHERE rental_date::DATE <= '2024-12-31'
),
credits AS (
    SELECT customer_id, sum(amount) AS credit FROM payments
    WHERE payment_date::DATE <= '2024-12-31'
    GROUP BY ALL
),
settled AS (
    SELECT *, DATE '2024-12-31' - rental_date::DATE AS age,
           least(charge, sum(charge) OVER oldest_first - greatest(credit, 0)) AS unpaid
    FROM charges LEFT JOIN credits USING (customer_id)
    WINDOW oldest_first AS (PARTITION BY customer_id ORDER BY rental_date, rental_id)
)
SELECT customer_id,
       sum(if(age <= 30, unpaid, 0))::DECIMAL(22, 2) AS due_0_30,
       sum(if(age BETWEEN 31 AND 90, unpaid, 0))::DECIMAL(22, 2) AS due_31_90,
       sum(if(age > 90, unpaid, 0))::DECIMAL(22, 2) AS due_over_90,
       sum(unpaid)::DECIMAL(22, 2) AS total_due,
       min(rental_date)::DATE AS oldest_unpaid
FROM settled
WHERE unpaid > 0
GROUP BY customer_id
