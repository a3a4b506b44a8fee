SELECT p.* REPLACE (if(r.rental_id IS NULL, p.rental_id, NULL) AS rental_id),
       r.rental_id IS NOT NULL AS detached
FROM payments p
LEFT JOIN rentals r ON r.rental_id = p.rental_id AND r.return_date < '2023-07-01'
