SELECT rental_id, customer_id, email, film_id, r.store_id,
       DATE '2024-11-30' - rental_date::DATE - rental_duration AS days_overdue,
       days_overdue::DECIMAL(22, 2) AS late_fee,
       if(days_overdue > 2::BIGINT * rental_duration, replacement_cost, 0)::DECIMAL(12, 2)
           AS replacement_due
FROM film_rentals r
LEFT JOIN rental_customers USING (customer_id)
WHERE (return_date IS NULL OR return_date::DATE > '2024-11-30') AND days_overdue > 0
