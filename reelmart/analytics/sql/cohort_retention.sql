WITH dated AS (
    SELECT customer_id, rental_date, min(rental_date) OVER (PARTITION BY customer_id) AS joined
    FROM rentals SEMI JOIN rental_customers USING (customer_id)
),
sized AS (
    SELECT *, strftime(joined, '%Y%m')::INT AS cohort_month,
           count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dated
)
SELECT cohort_month, datediff('month', joined, rental_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS rental_count,
       active_customers / cohort_size AS retention
FROM sized
GROUP BY cohort_month, months_since, cohort_size
