SELECT later.rental_id, inventory_id, count(*) AS conflicts,
       count(*) FILTER (earlier.return_date IS NULL) AS open_conflicts,
       first(earlier.rental_id ORDER BY earlier.rental_date, earlier.rental_id) AS first_conflict_id
FROM rentals later
JOIN rentals earlier USING (inventory_id)
WHERE (earlier.rental_date, earlier.rental_id) < (later.rental_date, later.rental_id)
  AND (earlier.return_date IS NULL OR earlier.return_date > later.rental_date)
GROUP BY ALL
