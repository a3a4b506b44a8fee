SELECT DISTINCT ON (payment_id)
       payment_id, p.customer_id, r.rental_id AS matched_rental_id,
       r.rental_date AS matched_rental_date
FROM (FROM payments ANTI JOIN rentals USING (rental_id)) p
LEFT JOIN rentals r
       ON r.customer_id = p.customer_id
      AND r.rental_date BETWEEN p.payment_date - INTERVAL 720 HOURS AND p.payment_date
ORDER BY r.rental_date DESC, r.rental_id DESC
