SELECT report, row_count, coalesce(total, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'rental_summary', count(*), sum(rental_rate)
    FROM loaded_rentals WHERE rental_date::DATE IN (FROM calendar_days)
    UNION ALL
    SELECT 'payment_summary', count(*), sum(amount)
    FROM loaded_payments WHERE payment_date::DATE IN (FROM calendar_days)
    UNION ALL
    SELECT 'film_performance', count(DISTINCT (film_id, store_id)), sum(amount)
    FROM films LEFT JOIN rental_payments USING (film_id)
    UNION ALL
    SELECT 'store_performance', (SELECT count(*) FROM stores), sum(amount) FROM rental_payments
    UNION ALL
    SELECT 'customer_lifetime_value', (SELECT count(*) FROM rental_customers),
           sum(amount * coalesce(rentals, 1))
    FROM loaded_payments
    LEFT JOIN (SELECT customer_id, count(*) AS rentals FROM loaded_rentals GROUP BY ALL)
        USING (customer_id)
) totals (report, row_count, total)
