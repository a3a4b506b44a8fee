WITH film_months AS (
    SELECT film_id, date_trunc('month', payment_date) AS month_start,
           sum(amount)::DECIMAL(22, 2) AS revenue
    FROM payments
    JOIN film_rentals USING (rental_id)
    GROUP BY ALL
)
SELECT strftime(month_start, '%Y%m')::INT AS year_month, name AS category,
       row_number() OVER (PARTITION BY month_start, name ORDER BY revenue DESC, film_id)::INT
           AS position,
       film_id, title, revenue, (
           SELECT revenue FROM film_months earlier
           WHERE earlier.film_id = m.film_id
             AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
       ) AS previous_revenue
FROM film_months m
JOIN (SELECT DISTINCT film_id, name FROM category_entries) USING (film_id)
JOIN films USING (film_id)
QUALIFY position <= 5
